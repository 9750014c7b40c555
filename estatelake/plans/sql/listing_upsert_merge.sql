-- uses: gated_feed
-- Latest crawled_at per key, ties to the smallest offset.
SELECT source, source_id, kafka_offset, crawled_at, document FROM (
  SELECT source, source_id, kafka_offset, msg_value AS document,
         TRY_CAST(json_extract_string(msg_value, '$.crawled_at') AS TIMESTAMPTZ) AS crawled_at
  FROM gated_feed WHERE gated) c
WHERE crawled_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source, source_id ORDER BY crawled_at DESC, kafka_offset) = 1
