-- Hourly error rate per source over the whole log in one batch; equal to the streaming result.
WITH l AS (SELECT DISTINCT * FROM crawl_log)
SELECT source, date_trunc('hour', requested_at) AS window_start, count(*) AS requests,
       count(*) FILTER (WHERE outcome <> 'success') AS failures,
       count(*) FILTER (WHERE outcome <> 'success') / count(*) AS error_rate,
       count(*) FILTER (WHERE outcome <> 'success') / count(*) > 0.2 AS alert
FROM l GROUP BY source, date_trunc('hour', requested_at)
