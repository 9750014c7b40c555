-- Listing pages within the page cap and before the first unusable page of the run.
WITH f AS (
  SELECT p.page_id, p.run_id, p.source, p.page_no, c.max_pages,
         coalesce(p.http_status <> 200, true) OR p.html IS NULL OR p.html = ''
           OR contains(p.html, 'Verify you are human')
           OR NOT contains(p.html, 'class="' || c.card_class || '"') AS unusable
  FROM crawl_pages p JOIN portal_config c USING (source) WHERE p.kind = 'listing')
SELECT page_id, run_id, source, page_no FROM f a
WHERE NOT unusable AND page_no <= max_pages
  AND NOT EXISTS (SELECT 1 FROM f b WHERE b.run_id = a.run_id AND b.unusable AND b.page_no <= a.page_no)
