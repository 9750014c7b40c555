-- First and last crawl per listing, with place and type of its current version.
lifetimes AS (
  SELECT s.source, s.source_id, s.snapshot_id, s.property_type, l.first_crawl, l.last_crawl,
         coalesce(d.canonical, nfc_normalize(trim(s.location.district))) AS district,
         coalesce(c.canonical, nfc_normalize(trim(s.location.city))) AS city,
         max(l.last_crawl) OVER (PARTITION BY s.source) AS portal_last_crawl
  FROM (SELECT * FROM listing_snapshots
        QUALIFY row_number() OVER (PARTITION BY source, source_id
                                   ORDER BY crawled_at DESC, updated_at DESC NULLS LAST, snapshot_id DESC) = 1) s
  JOIN (SELECT source, source_id, min(crawled_at) AS first_crawl, max(crawled_at) AS last_crawl
        FROM listing_snapshots GROUP BY ALL) l USING (source, source_id)
  LEFT JOIN place_aliases d ON d.level = 'district' AND d.alias = nfc_normalize(trim(s.location.district))
  LEFT JOIN place_aliases c ON c.level = 'city' AND c.alias = nfc_normalize(trim(s.location.city)))
