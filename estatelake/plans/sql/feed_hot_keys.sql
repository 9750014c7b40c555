-- uses: gated_feed
-- The 20 most re-published listings.
SELECT CAST(row_number() OVER (ORDER BY messages DESC, source, source_id) AS INTEGER) AS rank, * FROM (
  SELECT source, source_id, count(*) AS messages, count(DISTINCT msg_value) AS distinct_values,
         min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset
  FROM gated_feed WHERE gated GROUP BY source, source_id
  ORDER BY messages DESC, source, source_id LIMIT 20) t
