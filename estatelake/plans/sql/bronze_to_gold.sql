-- uses: current_listings
-- uses: properties
SELECT f.city AS city, f.district AS district, property_type, f.is_rent AS is_rent, count(*) AS properties, sum(listings) AS listings,
       count(amount_vnd) AS priced, quantile_disc(CAST(amount_vnd AS DOUBLE), 0.5) AS median_price,
       quantile_disc(CASE WHEN amount_vnd > 0 AND f.area > 0 THEN CAST(amount_vnd AS DOUBLE) / f.area END, 0.5) AS median_ppm2
FROM properties GROUP BY ALL
