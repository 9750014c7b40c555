-- uses: current_listings
WITH n AS (
  SELECT source, c_district AS district,
         CASE WHEN regexp_replace(contact_info.phone, '[^0-9]', '', 'g') LIKE '84%'
              THEN '0' || substr(regexp_replace(contact_info.phone, '[^0-9]', '', 'g'), 3)
              ELSE regexp_replace(contact_info.phone, '[^0-9]', '', 'g') END AS phone
  FROM current_listings),
c AS (SELECT phone, district, source, count(*) AS n FROM n
      WHERE length(phone) >= 10 AND district IS NOT NULL GROUP BY ALL)
SELECT a.phone, a.district, a.source AS source_a, b.source AS source_b, a.n AS n_a, b.n AS n_b
FROM c a JOIN c b ON a.phone = b.phone AND a.district = b.district AND a.source < b.source
