-- Each request once.
SELECT DISTINCT * FROM crawl_log
