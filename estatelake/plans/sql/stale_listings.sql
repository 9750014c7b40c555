-- uses: lifetimes
-- Listings whose portal was crawled more than 30 days after their own last crawl.
SELECT source, source_id, snapshot_id, last_crawl, portal_last_crawl,
       (epoch_us(portal_last_crawl) - epoch_us(last_crawl)) // 86400000000 AS days_unseen
FROM lifetimes WHERE epoch_us(portal_last_crawl) - epoch_us(last_crawl) > 30 * 86400000000
