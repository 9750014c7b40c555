-- Requests to the same domain in the trailing second (both ends included), self excluded.
WITH l AS (SELECT DISTINCT * FROM crawl_log)
SELECT req_id, domain, requested_at,
       count(*) OVER (PARTITION BY domain ORDER BY requested_at
                      RANGE BETWEEN INTERVAL 1 SECOND PRECEDING AND CURRENT ROW) - 1 AS prior,
       count(*) OVER (PARTITION BY domain ORDER BY requested_at
                      RANGE BETWEEN INTERVAL 1 SECOND PRECEDING AND CURRENT ROW) - 1 >= 5 AS flagged
FROM l
