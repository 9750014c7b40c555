-- uses: current_listings
WITH s AS (SELECT * FROM fact WHERE NOT is_rent AND city IS NOT NULL AND district IS NOT NULL),
c AS (SELECT city, district, count(*) AS listings FROM s GROUP BY ALL),
m AS (SELECT city, district, price_per_m2 AS v,
             row_number() OVER (PARTITION BY city, district ORDER BY price_per_m2) AS rn,
             count(*) OVER (PARTITION BY city, district) AS n
      FROM s WHERE price_per_m2 IS NOT NULL),
md AS (SELECT city, district, min(v) AS median_ppm2 FROM m WHERE rn * 2 >= n GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY listings DESC, city, district) AS INTEGER) AS rank, c.city, c.district,
       listings, median_ppm2
FROM c LEFT JOIN md USING (city, district)
ORDER BY listings DESC, city, district LIMIT 10
