-- Messages published before the maximum publish time of all smaller offsets.
WITH h AS (
  SELECT kafka_offset, published_at,
         max(published_at) OVER (ORDER BY kafka_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
  FROM listing_feed)
SELECT kafka_offset, published_at, high_water,
       (epoch_us(high_water) - epoch_us(published_at)) / 1e6 AS lateness_s
FROM h WHERE published_at < high_water
