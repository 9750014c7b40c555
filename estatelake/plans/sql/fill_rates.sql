-- Share of filled values (not null and, for text, not '') per source and field.
WITH cells AS (
  SELECT s.source, 'url' AS field, s.url IS NOT NULL AND s.url <> '' AS ok FROM listing_snapshots s
  UNION ALL SELECT s.source, 'title' AS field, s.title IS NOT NULL AND s.title <> '' AS ok FROM listing_snapshots s
  UNION ALL SELECT s.source, 'description' AS field, s.description IS NOT NULL AND s.description <> '' AS ok FROM listing_snapshots s
  UNION ALL SELECT s.source, 'property_type' AS field, s.property_type IS NOT NULL AND s.property_type <> '' AS ok FROM listing_snapshots s
  UNION ALL SELECT s.source, 'price.amount' AS field, s.price.amount IS NOT NULL AS ok FROM listing_snapshots s
  UNION ALL SELECT s.source, 'location.district' AS field, s.location.district IS NOT NULL AND s.location.district <> '' AS ok FROM listing_snapshots s
  UNION ALL SELECT s.source, 'location.city' AS field, s.location.city IS NOT NULL AND s.location.city <> '' AS ok FROM listing_snapshots s
  UNION ALL SELECT s.source, 'location.coordinates' AS field, s.location.coordinates IS NOT NULL AS ok FROM listing_snapshots s
  UNION ALL SELECT s.source, 'features.area' AS field, s.features.area IS NOT NULL AS ok FROM listing_snapshots s
  UNION ALL SELECT s.source, 'features.bedrooms' AS field, s.features.bedrooms IS NOT NULL AS ok FROM listing_snapshots s
  UNION ALL SELECT s.source, 'contact_info.phone' AS field, s.contact_info.phone IS NOT NULL AND s.contact_info.phone <> '' AS ok FROM listing_snapshots s
  UNION ALL SELECT s.source, 'posted_date' AS field, s.posted_date IS NOT NULL AS ok FROM listing_snapshots s)
SELECT source, field, count(*) AS rows, count(*) FILTER (WHERE ok) AS filled,
       count(*) FILTER (WHERE ok) / count(*) AS fill_rate
FROM cells GROUP BY source, field
