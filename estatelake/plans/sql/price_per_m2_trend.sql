-- uses: current_listings
WITH s AS (SELECT * FROM fact WHERE NOT is_rent AND city IS NOT NULL AND price_per_m2 IS NOT NULL),
m AS (SELECT city, month, price_per_m2 AS v,
             row_number() OVER (PARTITION BY city, month ORDER BY price_per_m2) AS rn,
             count(*) OVER (PARTITION BY city, month) AS n FROM s),
cur AS (SELECT city, month, max(n) AS n, min(v) FILTER (WHERE rn * 2 >= n) AS median_ppm2 FROM m GROUP BY ALL)
SELECT c.city, c.month, c.n, c.median_ppm2, p.median_ppm2 AS prev_median, c.median_ppm2 / p.median_ppm2 - 1 AS change_pct
FROM cur c LEFT JOIN cur p ON p.city = c.city AND p.month = c.month - INTERVAL 1 MONTH
