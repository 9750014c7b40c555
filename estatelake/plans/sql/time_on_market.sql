-- uses: lifetimes
-- Days from first to last crawl, and the lower median of each district and property type.
WITH d AS (SELECT *, date_diff('day', first_crawl::DATE, last_crawl::DATE) AS days FROM lifetimes),
r AS (SELECT *, row_number() OVER (PARTITION BY city, district, property_type ORDER BY days) AS rank,
             count(*) OVER (PARTITION BY city, district, property_type) AS group_size FROM d)
SELECT source, source_id, first_crawl, last_crawl, days, city, district, property_type, group_size,
       max(CASE WHEN rank = (group_size + 1) // 2 THEN days END) OVER (PARTITION BY city, district, property_type) AS median_days
FROM r
