-- Newest crawl per listing: latest crawled_at, then latest updated_at (nulls last), then largest snapshot_id.
SELECT source, source_id, snapshot_id, crawled_at, versions FROM (
  SELECT source, source_id, snapshot_id, crawled_at,
         count(*) OVER (PARTITION BY source, source_id) AS versions,
         row_number() OVER (PARTITION BY source, source_id
                            ORDER BY crawled_at DESC, updated_at DESC NULLS LAST, snapshot_id DESC) AS rn
  FROM listing_snapshots) t
WHERE rn = 1
