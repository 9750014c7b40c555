-- uses: gated_feed
-- Gated keys that the stored history does not hold.
SELECT source, source_id, min(kafka_offset) AS first_offset, count(*) AS messages
FROM gated_feed g
WHERE gated AND NOT EXISTS (
  SELECT 1 FROM listing_snapshots s WHERE s.source = g.source AND s.source_id = g.source_id)
GROUP BY source, source_id
