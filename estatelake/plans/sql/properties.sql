-- Silver listings with the property that each belongs to, and one row for each property.
property_listings AS (
  SELECT f.source, f.source_id, f.city, f.district, f.area, f.is_rent, f.amount_vnd, f.property_type, c.crawled_at,
         c.features.bedrooms AS bedrooms, c.features.bathrooms AS bathrooms, c.features.floors AS floors, c.description,
         (SELECT min(s.crawled_at) FROM listing_snapshots s WHERE s.source = f.source AND s.source_id = f.source_id) AS first_crawl,
         regexp_replace(regexp_replace(c.contact_info.phone, '[^0-9]', '', 'g'), '^84', '0') AS phone,
         CASE WHEN length(phone) >= 10 AND f.city IS NOT NULL AND f.district IS NOT NULL AND f.area > 0
              THEN concat_ws('|', phone, f.city, f.district, f.area, f.is_rent) ELSE concat_ws('#', f.source, f.source_id) END AS property
  FROM fact f JOIN current_listings c USING (source, source_id)),
properties AS (
  SELECT arg_min(struct_pack(source, source_id, city, district, area, is_rent), (first_crawl, source, source_id)) AS f,
         count(*) AS listings, count(DISTINCT source) AS portals, min(amount_vnd) AS min_amount_vnd, max(amount_vnd) AS max_amount_vnd,
         first(property_type ORDER BY crawled_at DESC, source, source_id) FILTER (trim(property_type) <> '') AS property_type,
         first(amount_vnd ORDER BY crawled_at DESC, source, source_id) FILTER (amount_vnd IS NOT NULL) AS amount_vnd,
         first(bedrooms ORDER BY crawled_at DESC, source, source_id) FILTER (bedrooms IS NOT NULL) AS bedrooms,
         first(bathrooms ORDER BY crawled_at DESC, source, source_id) FILTER (bathrooms IS NOT NULL) AS bathrooms,
         first(floors ORDER BY crawled_at DESC, source, source_id) FILTER (floors IS NOT NULL) AS floors,
         first(description ORDER BY crawled_at DESC, source, source_id) FILTER (trim(description) <> '') AS description
  FROM property_listings GROUP BY property)
