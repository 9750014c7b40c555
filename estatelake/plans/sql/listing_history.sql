-- Periods of unchanged cleaned title and price per listing, counted by gaps and islands.
WITH once AS (
  SELECT source, source_id, crawled_at, nullif(price.amount, 0) AS amount,
         lower(trim(regexp_replace(
           trim(regexp_replace(coalesce(nfc_normalize(title), ''),
                '[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')),
           '[^\p{L}\p{N}_\s.,\-]', '', 'g'))) AS title
  FROM listing_snapshots
  QUALIFY row_number() OVER (PARTITION BY source, source_id, crawled_at ORDER BY updated_at DESC NULLS LAST, snapshot_id DESC) = 1),
marked AS (
  SELECT *, CASE WHEN lag(crawled_at) OVER w IS NOT NULL AND title IS NOT DISTINCT FROM lag(title) OVER w
                  AND amount IS NOT DISTINCT FROM lag(amount) OVER w THEN 0 ELSE 1 END AS starts
  FROM once WINDOW w AS (PARTITION BY source, source_id ORDER BY crawled_at)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY source, source_id ORDER BY crawled_at) AS version FROM marked),
periods AS (
  SELECT source, source_id, version, min(crawled_at) AS valid_from, any_value(title) AS title, any_value(amount) AS amount, count(*) AS crawls
  FROM numbered GROUP BY ALL)
SELECT source, source_id, version, valid_from, lead(valid_from) OVER v AS valid_to, lead(valid_from) OVER v IS NULL AS is_current,
       title, amount, crawls
FROM periods WINDOW v AS (PARTITION BY source, source_id ORDER BY version)
