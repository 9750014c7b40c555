-- uses: current_listings
WITH prices AS (
  SELECT f.city, s.source, s.source_id, date_trunc('month', s.crawled_at)::DATE AS month,
         first(s.price.amount ORDER BY s.crawled_at DESC, s.updated_at DESC NULLS LAST, s.snapshot_id DESC) AS amount
  FROM fact f JOIN listing_snapshots s USING (source, source_id)
  WHERE NOT f.is_rent AND f.city IS NOT NULL AND s.price.amount > 0 GROUP BY ALL),
changes AS (
  SELECT p.city, p.month, count(*) AS matched, exp(avg(ln(p.amount / q.amount))) AS change
  FROM prices p JOIN prices q ON q.source = p.source AND q.source_id = p.source_id AND q.month + INTERVAL 1 MONTH = p.month GROUP BY ALL),
calendar AS (
  SELECT city, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM prices GROUP BY city)
SELECT city, month, coalesce(matched, 0) AS matched, change,
       100 * exp(sum(coalesce(ln(change), 0)) OVER (PARTITION BY city ORDER BY month)) AS price_index
FROM calendar LEFT JOIN changes USING (city, month)
