-- Validation errors of every feed message holding a JSON object, in rule order, with its source as text;
-- a key holding null counts as present.
fv_records AS (
  SELECT kafka_offset, msg_value AS j FROM listing_feed
  WHERE msg_value IS NOT NULL AND json_valid(msg_value) AND json_type(msg_value) = 'OBJECT'),
fv_checks AS (
  SELECT kafka_offset,
    CASE WHEN coalesce(json_type(j, '$.source'), 'NULL') = 'NULL' THEN NULL
         WHEN json_type(j, '$.source') = 'VARCHAR' THEN j->>'$.source'
         ELSE CAST(json_extract(j, '$.source') AS VARCHAR) END AS source,
    NOT (json_exists(j, '$.source') AND json_exists(j, '$.source_id') AND json_exists(j, '$.url')
         AND json_exists(j, '$.title') AND json_exists(j, '$.price') AND json_exists(j, '$.location')
         AND json_exists(j, '$.crawled_at')) AS missing,
    json_exists(j, '$.url') AND NOT coalesce(json_type(j, '$.url') = 'VARCHAR' AND regexp_full_match(j->>'$.url',
      '(?i)https?://(([a-z0-9-]+[.])+[a-z]{2,6}|localhost|[0-9]{1,3}([.][0-9]{1,3}){3})(:[0-9]+)?(/|[/?]\S+)?'), false) AS url_bad,
    json_exists(j, '$.price') AND NOT coalesce(json_type(j, '$.price') = 'OBJECT' AND json_exists(j, '$.price.amount')
      AND json_exists(j, '$.price.currency') AND json_exists(j, '$.price.unit'), false) AS price_fields_bad,
    coalesce(json_type(j, '$.price') = 'OBJECT' AND json_exists(j, '$.price.amount')
      AND json_type(j, '$.price.amount') NOT IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN'), false) AS amount_bad,
    coalesce(json_type(j, '$.location') = 'OBJECT' AND json_exists(j, '$.location.coordinates'), false) AS has_coords,
    coalesce(json_type(j, '$.location.coordinates') = 'OBJECT' AND json_type(j, '$.location.coordinates.latitude')
      IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN'), false) AS lat_ok,
    coalesce(json_type(j, '$.location.coordinates') = 'OBJECT' AND json_type(j, '$.location.coordinates.longitude')
      IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN'), false) AS lon_ok,
    coalesce(json_type(j, '$.contact_info') = 'OBJECT', false) AS contact_obj,
    j, json_type(j, '$.contact_info.phone') AS pt, j->>'$.contact_info.phone' AS pv,
    json_type(j, '$.contact_info.email') AS et, j->>'$.contact_info.email' AS ev
  FROM fv_records),
fv_truth AS (
  -- Truthiness of the phone and e-mail values: non-empty text or collection, non-zero number, true.
  SELECT *,
    CASE WHEN pt IS NULL OR pt = 'NULL' THEN false WHEN pt = 'VARCHAR' THEN pv <> '' WHEN pt = 'BOOLEAN' THEN pv = 'true'
         WHEN pt IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(pv AS DOUBLE) <> 0
         WHEN pt = 'ARRAY' THEN json_array_length(j, '$.contact_info.phone') > 0
         WHEN pt = 'OBJECT' THEN len(json_keys(j, '$.contact_info.phone')) > 0 ELSE true END AS phone_set,
    CASE WHEN et IS NULL OR et = 'NULL' THEN false WHEN et = 'VARCHAR' THEN ev <> '' WHEN et = 'BOOLEAN' THEN ev = 'true'
         WHEN et IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(ev AS DOUBLE) <> 0
         WHEN et = 'ARRAY' THEN json_array_length(j, '$.contact_info.email') > 0
         WHEN et = 'OBJECT' THEN len(json_keys(j, '$.contact_info.email')) > 0 ELSE true END AS email_set
  FROM fv_checks),
feed_errors AS (
  SELECT kafka_offset, source, list_filter([
    CASE WHEN missing THEN 'Missing required fields' END,
    CASE WHEN url_bad THEN 'Invalid URL format' END,
    CASE WHEN price_fields_bad THEN 'Missing required price fields' END,
    CASE WHEN amount_bad THEN 'Invalid price amount' END,
    CASE WHEN has_coords AND NOT lat_ok THEN 'Invalid latitude' END,
    CASE WHEN has_coords AND NOT lon_ok THEN 'Invalid longitude' END,
    CASE WHEN contact_obj AND phone_set AND NOT coalesce(pt = 'VARCHAR' AND regexp_full_match(pv,
      '\+?[\p{Nd}\p{Zs}\t\n\x{0B}\f\r\x{85}\x{2028}\x{2029}-]{10,}'), false) THEN 'Invalid phone number format' END,
    CASE WHEN contact_obj AND email_set AND NOT coalesce(et = 'VARCHAR' AND regexp_full_match(ev,
      '[\pL\pM\pN_.-]+@[\pL\pM\pN_.-]+\.[\pL\pM\pN_]+'), false) THEN 'Invalid email format' END
  ], lambda x: x IS NOT NULL) AS errors
  FROM fv_truth)
