-- Latency per source and outcome; p95 = smallest value reached by 95 % of requests.
WITH l AS (SELECT DISTINCT * FROM crawl_log),
r AS (
  SELECT source, outcome, elapsed_ms,
         row_number() OVER (PARTITION BY source, outcome ORDER BY elapsed_ms) AS rn,
         count(*) OVER (PARTITION BY source, outcome) AS n
  FROM l)
SELECT source, outcome, count(*) AS requests, avg(elapsed_ms) AS mean_ms,
       min(elapsed_ms) FILTER (WHERE rn * 20 >= 19 * n) AS p95_ms, max(elapsed_ms) AS max_ms
FROM r GROUP BY source, outcome
