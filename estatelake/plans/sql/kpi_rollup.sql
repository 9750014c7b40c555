-- uses: current_listings
SELECT CASE grouping(city, district) WHEN 0 THEN 'district' WHEN 1 THEN 'city' ELSE 'all' END AS level,
       city, district, count(*) AS listings, avg(CAST(amount_vnd AS DOUBLE)) AS avg_price
FROM fact WHERE NOT is_rent
GROUP BY ROLLUP (city, district)
