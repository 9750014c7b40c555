-- Price text by portal profile: negotiable or blank gives 0; '/tháng' marks monthly; first scale word wins.
WITH t AS (
  SELECT s.snapshot_id, lower(s.price.original_text) AS t, coalesce(p.price_profile, '') AS profile
  FROM listing_snapshots s LEFT JOIN portal_config p ON p.source = s.source
  WHERE s.price.original_text IS NOT NULL),
b AS (
  SELECT *, replace(t, '/tháng', '') AS body,
         t = 'liên hệ' OR t LIKE '%thỏa thuận%' OR t LIKE '%thương lượng%' OR trim(t) = '' AS zero
  FROM t),
u AS (
  SELECT *, TRY_CAST(regexp_replace(body, '[^0-9.]', '', 'g') AS DOUBLE) AS n,
         CASE WHEN zero THEN 'total'
              WHEN body LIKE '%tỷ%' THEN 'billion'
              WHEN body LIKE '%triệu%' THEN 'million'
              WHEN body LIKE '%nghìn%' AND profile <> 'vnd_no_thousand' THEN 'thousand'
              ELSE 'total' END AS unit
  FROM b)
SELECT snapshot_id,
  CASE WHEN zero THEN 0.0
       ELSE n * CASE unit WHEN 'billion' THEN (CASE WHEN profile = 'million' THEN 1000 ELSE 1e9 END)
                          WHEN 'million' THEN (CASE WHEN profile = 'million' THEN 1 ELSE 1e6 END)
                          WHEN 'thousand' THEN (CASE WHEN profile = 'million' THEN 1e-3 ELSE 1e3 END)
                          ELSE (CASE WHEN profile = 'million' THEN 1e-6 ELSE 1 END) END
  END AS amount,
  CASE WHEN t LIKE '%usd%' OR t LIKE '%$%' THEN 'USD' ELSE 'VND' END AS currency,
  unit,
  CASE WHEN t LIKE '%/tháng%' THEN 'monthly' END AS period
FROM u
