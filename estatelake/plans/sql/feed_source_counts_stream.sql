-- uses: gated_feed
-- Funnel per source value of decodable messages.
SELECT source, count(*) AS received, count(*) FILTER (WHERE gated) AS gated,
       count(DISTINCT CASE WHEN gated THEN source_id END) AS stored,
       count(*) FILTER (WHERE gated) - count(DISTINCT CASE WHEN gated THEN source_id END) AS duplicates
FROM gated_feed GROUP BY source
