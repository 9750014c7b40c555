-- Decodable feed messages (a JSON object) with their top-level gate fields.
gated_feed AS (
  SELECT kafka_offset, msg_value, published_at,
         json_extract_string(msg_value, '$.source') AS source,
         json_extract_string(msg_value, '$.source_id') AS source_id,
         json_extract_string(msg_value, '$.title') AS title,
         coalesce(json_extract_string(msg_value, '$.source'), '') <> ''
           AND coalesce(json_extract_string(msg_value, '$.source_id'), '') <> ''
           AND coalesce(json_extract_string(msg_value, '$.title'), '') <> '' AS gated
  FROM listing_feed
  WHERE coalesce(json_valid(msg_value), false) AND json_type(msg_value::JSON) = 'OBJECT')
