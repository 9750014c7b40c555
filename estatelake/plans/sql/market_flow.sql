-- uses: lifetimes
-- Listings per city and month, each counted in every month from its first to its last crawl.
WITH p AS (
  SELECT source, source_id, crawled_at, price.amount AS amount, min(snapshot_id) AS snapshot_id
  FROM listing_snapshots WHERE price.amount IS NOT NULL AND price.amount <> 0 GROUP BY ALL),
cuts AS (
  SELECT DISTINCT source, source_id, date_trunc('month', crawled_at)::DATE AS month
  FROM (SELECT *, lag(amount) OVER (PARTITION BY source, source_id ORDER BY crawled_at, snapshot_id) AS before FROM p)
  WHERE amount < before),
months AS (
  SELECT *, unnest(generate_series(date_trunc('month', first_crawl), date_trunc('month', last_crawl), INTERVAL 1 MONTH))::DATE AS month
  FROM lifetimes WHERE city IS NOT NULL)
SELECT m.city, m.month, count(*) AS active,
       count(*) FILTER (date_trunc('month', first_crawl)::DATE = m.month) AS new_listings,
       count(*) FILTER (date_trunc('month', last_crawl)::DATE = m.month
                        AND epoch_us(portal_last_crawl) - epoch_us(last_crawl) > 30 * 86400000000) AS withdrawn,
       count(c.month) AS price_cuts
FROM months m LEFT JOIN cuts c ON c.source = m.source AND c.source_id = m.source_id AND c.month = m.month
GROUP BY m.city, m.month
