-- uses: gated_feed
-- Messages that are not stored for a reason other than being a duplicate.
SELECT f.kafka_offset,
       CASE WHEN g.kafka_offset IS NULL THEN 'malformed' ELSE 'missing_field' END AS reason,
       f.msg_value
FROM listing_feed f LEFT JOIN gated_feed g USING (kafka_offset)
WHERE g.kafka_offset IS NULL OR NOT g.gated
