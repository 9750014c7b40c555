-- Bot-check pages and whether each is the first of its run.
WITH c AS (SELECT page_id, run_id, source, kind, page_no, fetched_at FROM crawl_pages
           WHERE contains(html, 'Verify you are human'))
SELECT a.page_id, a.run_id, a.source, a.kind, a.fetched_at,
       NOT EXISTS (SELECT 1 FROM c b WHERE b.run_id = a.run_id AND b.page_id <> a.page_id AND (
           (a.kind = 'listing' AND b.kind = 'listing' AND b.page_no < a.page_no)
           OR b.fetched_at < a.fetched_at OR (b.fetched_at = a.fetched_at AND b.page_id < a.page_id))) AS first_in_run
FROM c a
