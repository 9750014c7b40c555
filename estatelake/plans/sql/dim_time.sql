-- One row per day from the first to the last crawl day (UTC).
WITH b AS (SELECT min(crawled_at)::DATE AS lo, max(crawled_at)::DATE AS hi FROM listing_snapshots),
d AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS day FROM b)
SELECT CAST(year(day) * 10000 + month(day) * 100 + day(day) AS INTEGER) AS date_key, day,
       year(day) AS year, quarter(day) AS quarter, month(day) AS month, weekofyear(day) AS week,
       day(day) AS day_of_month, isodow(day) AS day_of_week
FROM d
