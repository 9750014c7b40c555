-- uses: current_listings
WITH i AS (
  SELECT source, coalesce(media.images, []) AS imgs,
         regexp_extract(price_profile_base, '^([a-zA-Z][a-zA-Z0-9+.-]*://[^/]+)', 1) AS host
  FROM (SELECT c.*, p.base_url AS price_profile_base FROM current_listings c LEFT JOIN portal_config p USING (source))),
a AS (SELECT source, imgs,
             list_transform(imgs, lambda u: CASE WHEN starts_with(u, 'http') THEN u
                                            WHEN starts_with(u, '/') THEN host || u ELSE host || '/' || u END) AS abs
      FROM i)
SELECT source, count(*) AS listings, avg(len(list_distinct(abs))) AS avg_distinct_images,
       count(*) FILTER (WHERE len(list_distinct(imgs)) < len(imgs) OR len(list_distinct(abs)) < len(abs)) AS listings_with_repeats,
       sum(len(list_filter(imgs, lambda u: NOT starts_with(u, 'http')))) AS relative_links
FROM a GROUP BY source
