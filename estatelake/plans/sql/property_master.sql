-- uses: current_listings
-- uses: properties
SELECT f.source AS source, f.source_id AS source_id, f.city AS city, f.district AS district, f.area AS area, f.is_rent AS is_rent,
       listings, portals, property_type, amount_vnd, min_amount_vnd, max_amount_vnd, bedrooms, bathrooms, floors, description
FROM properties
