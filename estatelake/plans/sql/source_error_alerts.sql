-- Sources with more than 20 % failed requests.
WITH l AS (SELECT DISTINCT * FROM crawl_log)
SELECT source, count(*) AS requests, count(*) FILTER (WHERE outcome <> 'success') AS failures,
       count(*) FILTER (WHERE outcome <> 'success') / count(*) AS error_rate
FROM l GROUP BY source
HAVING count(*) FILTER (WHERE outcome <> 'success') / count(*) > 0.2
