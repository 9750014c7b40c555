-- Sessions per domain: a gap of 30 minutes or more starts a new one.
WITH l AS (SELECT DISTINCT * FROM crawl_log),
g AS (
  SELECT *, CASE WHEN lag(requested_at) OVER w IS NULL
                   OR requested_at - lag(requested_at) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_s
  FROM l WINDOW w AS (PARTITION BY domain ORDER BY requested_at)),
s AS (SELECT *, sum(new_s) OVER (PARTITION BY domain ORDER BY requested_at, req_id ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT domain, min(requested_at) AS session_start, max(requested_at) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS requests, count(*) FILTER (WHERE outcome <> 'success') AS failures
FROM s GROUP BY domain, sid
