-- uses: current_listings
WITH n AS (
  SELECT source, source_id, crawled_at,
         CASE WHEN regexp_replace(contact_info.phone, '[^0-9]', '', 'g') LIKE '84%'
              THEN '0' || substr(regexp_replace(contact_info.phone, '[^0-9]', '', 'g'), 3)
              ELSE regexp_replace(contact_info.phone, '[^0-9]', '', 'g') END AS phone
  FROM current_listings)
SELECT phone, count(DISTINCT (source, source_id)) AS listings, count(DISTINCT source) AS sources,
       min(crawled_at) AS first_crawl
FROM n WHERE length(phone) >= 10 GROUP BY phone
