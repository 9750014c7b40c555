-- Address parts from the end of the comma-separated full text.
WITH p AS (
  SELECT snapshot_id, list_transform(string_split(location.full_text, ','), lambda x: trim(x)) AS parts
  FROM listing_snapshots WHERE location.full_text IS NOT NULL),
s AS (
  SELECT snapshot_id,
         CASE WHEN len(parts) >= 3 THEN parts[-3] END AS ward,
         CASE WHEN len(parts) >= 2 THEN parts[-2] END AS district,
         parts[-1] AS city
  FROM p)
SELECT snapshot_id, ward, district, city,
       concat_ws(', ', nullif(district, ''), nullif(city, '')) AS display
FROM s
