-- uses: current_listings
-- Every pair of sale listings of one type at most 1000 m apart, then the lower median per listing.
WITH l AS (
  SELECT f.source, f.source_id, f.property_type, f.price_per_m2, radians(c.location.coordinates.latitude) AS lat,
         radians(c.location.coordinates.longitude) AS lon
  FROM fact f JOIN current_listings c USING (source, source_id)
  WHERE NOT f.is_rent AND f.price_per_m2 IS NOT NULL AND f.property_type IS NOT NULL
    AND c.location.coordinates.latitude BETWEEN -90 AND 90 AND c.location.coordinates.longitude BETWEEN -180 AND 180
    AND NOT (c.location.coordinates.latitude = 0 AND c.location.coordinates.longitude = 0)
    AND NOT (c.location.coordinates.latitude BETWEEN 100 AND 115 AND c.location.coordinates.longitude BETWEEN 5 AND 25)),
pairs AS (
  SELECT a.source, a.source_id, b.price_per_m2 AS other,
         row_number() OVER (PARTITION BY a.source, a.source_id ORDER BY b.price_per_m2) AS rank,
         count(*) OVER (PARTITION BY a.source, a.source_id) AS n
  FROM l a JOIN l b ON a.property_type = b.property_type AND (a.source, a.source_id) <> (b.source, b.source_id)
   AND 2 * 6371000 * asin(sqrt(least(1, pow(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2)))) <= 1000),
middle AS (SELECT source, source_id, n, other FROM pairs WHERE rank = (n + 1) // 2)
SELECT l.source, l.source_id, l.price_per_m2, coalesce(m.n, 0) AS comparables, m.other AS median_ppm2, l.price_per_m2 / m.other AS ratio
FROM l LEFT JOIN middle m USING (source, source_id)
