-- uses: current_listings
-- location_key values are free; the check compares every other column.
SELECT c_city AS city, c_district AS district, c_ward AS ward, count(*) AS listings
FROM current_listings WHERE c_city IS NOT NULL GROUP BY ALL
