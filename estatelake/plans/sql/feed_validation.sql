-- uses: feed_errors
-- Per decodable feed record: its validation errors and whether it is valid.
SELECT kafka_offset, len(errors) = 0 AS is_valid, errors FROM feed_errors
