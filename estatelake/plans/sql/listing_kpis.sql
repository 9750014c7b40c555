-- uses: current_listings
-- Lower median = value at position ceil(n/2) in ascending order.
WITH s AS (SELECT * FROM fact WHERE NOT is_rent AND city IS NOT NULL),
mp AS (SELECT city, district, month, property_type, CAST(amount_vnd AS DOUBLE) AS v,
              row_number() OVER (PARTITION BY city, district, month, property_type ORDER BY amount_vnd) AS rn,
              count(*) OVER (PARTITION BY city, district, month, property_type) AS n
       FROM s WHERE amount_vnd IS NOT NULL),
mq AS (SELECT city, district, month, property_type, price_per_m2 AS v,
              row_number() OVER (PARTITION BY city, district, month, property_type ORDER BY price_per_m2) AS rn,
              count(*) OVER (PARTITION BY city, district, month, property_type) AS n
       FROM s WHERE price_per_m2 IS NOT NULL),
a AS (SELECT city, district, month, property_type, count(*) AS listings, count(amount_vnd) AS priced,
             avg(CAST(amount_vnd AS DOUBLE)) AS avg_price FROM s GROUP BY ALL)
SELECT a.*, (SELECT min(v) FROM mp WHERE mp.city IS NOT DISTINCT FROM a.city AND mp.district IS NOT DISTINCT FROM a.district
               AND mp.month IS NOT DISTINCT FROM a.month AND mp.property_type IS NOT DISTINCT FROM a.property_type
               AND rn * 2 >= n) AS median_price,
       (SELECT min(v) FROM mq WHERE mq.city IS NOT DISTINCT FROM a.city AND mq.district IS NOT DISTINCT FROM a.district
               AND mq.month IS NOT DISTINCT FROM a.month AND mq.property_type IS NOT DISTINCT FROM a.property_type
               AND rn * 2 >= n) AS median_ppm2
FROM a
