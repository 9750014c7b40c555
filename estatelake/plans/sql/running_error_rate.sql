-- Error rate of each job after every request.
WITH l AS (SELECT DISTINCT * FROM crawl_log),
r AS (
  SELECT req_id, job_id,
         count(*) OVER w AS seen,
         sum(CASE WHEN outcome <> 'success' THEN 1 ELSE 0 END) OVER w AS failed
  FROM l WINDOW w AS (PARTITION BY job_id ORDER BY requested_at, req_id ROWS UNBOUNDED PRECEDING))
SELECT req_id, job_id, seen, failed, failed / seen AS running_error_rate, failed / seen > 0.2 AS alert FROM r
