-- Per crawler job over distinct log lines.
WITH l AS (SELECT DISTINCT * FROM crawl_log),
j AS (
  SELECT job_id, min(source) AS source, count(*) AS requests,
         count(*) FILTER (WHERE outcome = 'success') AS successes,
         count(*) FILTER (WHERE outcome <> 'success') AS failures,
         coalesce(sum(items_found), 0) AS items,
         (epoch_us(max(requested_at)) - epoch_us(min(requested_at))) / 1e6 AS duration_s
  FROM l GROUP BY job_id)
SELECT job_id, source, requests, successes, failures, items,
       failures / requests AS error_rate, 1 - failures / requests AS success_rate, duration_s,
       CASE WHEN duration_s > 0 THEN requests / duration_s END AS rps
FROM j
