-- Crawls whose amount differs from the previous remaining crawl of the listing.
WITH p AS (
  SELECT source, source_id, crawled_at, price.amount AS amount, min(snapshot_id) AS snapshot_id
  FROM listing_snapshots
  WHERE price.amount IS NOT NULL AND price.amount <> 0
  GROUP BY source, source_id, crawled_at, price.amount),
l AS (
  SELECT *, lag(amount) OVER w AS prev_amount, lag(crawled_at) OVER w AS prev_crawled_at
  FROM p WINDOW w AS (PARTITION BY source, source_id ORDER BY crawled_at, snapshot_id))
SELECT snapshot_id, source, source_id, prev_amount, amount, amount - prev_amount AS change,
       (amount - prev_amount) / prev_amount AS pct, prev_crawled_at, crawled_at
FROM l WHERE prev_amount IS NOT NULL AND prev_amount <> amount
