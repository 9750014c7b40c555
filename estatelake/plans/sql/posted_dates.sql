-- Posted date from relative words (today, yesterday, N days, N weeks) or an absolute date, relative to the crawl day.
WITH t AS (SELECT snapshot_id, lower(posted_text) AS t, CAST(crawled_at AS DATE) AS d0 FROM listing_snapshots)
SELECT snapshot_id,
  CASE WHEN t IS NULL THEN NULL
       WHEN t LIKE '%hôm nay%' THEN d0
       WHEN t LIKE '%hôm qua%' THEN d0 - 1
       WHEN regexp_matches(t, '([0-9]+)\s*ngày') THEN d0 - CAST(regexp_extract(t, '([0-9]+)\s*ngày', 1) AS INTEGER)
       WHEN regexp_matches(t, '([0-9]+)\s*tuần') THEN d0 - 7 * CAST(regexp_extract(t, '([0-9]+)\s*tuần', 1) AS INTEGER)
       ELSE CAST(coalesce(try_strptime(trim(t), '%Y-%m-%d'), try_strptime(trim(t), '%d/%m/%Y'),
                          try_strptime(trim(t), '%d-%m-%Y')) AS DATE)
  END AS posted_on
FROM t
