-- uses: gated_feed
-- Gated sources without a portal configuration.
SELECT source, count(*) AS messages, count(DISTINCT source_id) AS listings, min(published_at) AS first_seen
FROM gated_feed
WHERE gated AND source NOT IN (SELECT source FROM portal_config)
GROUP BY source
