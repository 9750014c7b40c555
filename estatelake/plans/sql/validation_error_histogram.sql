-- uses: feed_errors
-- Records per (source, error message) and their share of the source's validated records.
WITH totals AS (SELECT source, count(*) AS records FROM feed_errors GROUP BY source),
     hits AS (SELECT DISTINCT kafka_offset, source, unnest(errors) AS error FROM feed_errors)
SELECT h.source, h.error, count(*) AS n, count(*) / any_value(t.records) AS share
FROM hits h JOIN totals t ON h.source IS NOT DISTINCT FROM t.source
GROUP BY h.source, h.error
