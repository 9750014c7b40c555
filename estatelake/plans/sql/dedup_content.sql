-- uses: current_listings
WITH k AS (
  SELECT source, source_id, crawled_at, lower(title_clean) AS t, amount_vnd, c_district AS d, c_city AS c
  FROM current_listings WHERE amount_vnd IS NOT NULL AND c_district IS NOT NULL AND c_city IS NOT NULL),
g AS (
  SELECT *, count(*) OVER (PARTITION BY t, amount_vnd, d, c) AS group_size,
         first_value(source) OVER (PARTITION BY t, amount_vnd, d, c ORDER BY crawled_at, source, source_id) AS rep_source,
         first_value(source_id) OVER (PARTITION BY t, amount_vnd, d, c ORDER BY crawled_at, source, source_id) AS rep_source_id
  FROM k)
SELECT source, source_id, rep_source, rep_source_id, group_size FROM g WHERE group_size >= 2
