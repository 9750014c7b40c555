-- uses: gated_feed
-- First gated message per (source, source_id).
SELECT source, source_id, kafka_offset, title, msg_value AS document FROM (
  SELECT *, row_number() OVER (PARTITION BY source, source_id ORDER BY kafka_offset) AS rn
  FROM gated_feed WHERE gated) t
WHERE rn = 1
