-- Spoken-style price label; amounts of profile 'million' are in million VND.
WITH v AS (
  SELECT s.snapshot_id, s.price.period AS period,
         s.price.amount * CASE WHEN p.price_profile = 'million' THEN 1e6 ELSE 1 END AS v
  FROM listing_snapshots s LEFT JOIN portal_config p USING (source)
  WHERE s.price.amount > 0)
SELECT snapshot_id,
  CASE WHEN v >= 1e9 THEN 'giá khoảng ' || CAST(floor(v / 1e9) AS BIGINT) || ' tỷ'
         || CASE WHEN floor((v % 1e9) / 1e6) > 0 THEN ' ' || CAST(floor((v % 1e9) / 1e6) AS BIGINT) || ' triệu' ELSE '' END
       ELSE 'giá khoảng ' || CAST(floor(v / 1e6) AS BIGINT) || ' triệu' END
  || CASE WHEN period = 'monthly' THEN '/tháng' ELSE '' END AS label
FROM v
