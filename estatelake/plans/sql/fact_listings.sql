-- uses: current_listings
-- location_key values are free; the check compares every other column.
SELECT f.source, f.source_id, CAST(strftime(c.crawled_at, '%Y%m%d') AS INTEGER) AS date_key,
       f.property_type, f.amount_vnd, f.area, f.price_per_m2, f.is_rent
FROM fact f JOIN current_listings c USING (source, source_id)
