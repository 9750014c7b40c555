-- Latest crawl per listing with portal profile, canonical places, cleaned title and price in whole VND.
current_listings AS (
  SELECT s.*, p.price_profile,
         coalesce(d.canonical, nfc_normalize(trim(s.location.district))) AS c_district,
         coalesce(c.canonical, nfc_normalize(trim(s.location.city))) AS c_city,
         trim(s.location.ward) AS c_ward,
         CASE WHEN s.price.amount IS NULL OR s.price.amount = 0 THEN NULL
              ELSE CAST(round(s.price.amount * CASE WHEN p.price_profile = 'million' THEN 1e6 ELSE 1 END) AS DECIMAL(20,0))
         END AS amount_vnd,
         trim(regexp_replace(
           trim(regexp_replace(coalesce(nfc_normalize(s.title), ''),
                '[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')),
           '[^\p{L}\p{N}_\s.,\-]', '', 'g')) AS title_clean,
         regexp_full_match(coalesce(s.url, ''),
           '(?i)^https?://(([a-z0-9-]+[.])+[a-z]{2,6}|localhost|[0-9]{1,3}([.][0-9]{1,3}){3})(:[0-9]+)?(/|[/?]\S+)?$') AS url_ok
  FROM (SELECT * FROM listing_snapshots
        QUALIFY row_number() OVER (PARTITION BY source, source_id
                                   ORDER BY crawled_at DESC, updated_at DESC NULLS LAST, snapshot_id DESC) = 1) s
  LEFT JOIN portal_config p ON p.source = s.source
  LEFT JOIN place_aliases d ON d.level = 'district' AND d.alias = nfc_normalize(trim(s.location.district))
  LEFT JOIN place_aliases c ON c.level = 'city' AND c.alias = nfc_normalize(trim(s.location.city))),
fact AS (
  SELECT source, source_id, amount_vnd, features.area AS area, c_city AS city, c_district AS district,
         property_type, date_trunc('month', crawled_at)::DATE AS month,
         CASE WHEN amount_vnd > 0 AND features.area > 0 THEN CAST(amount_vnd AS DOUBLE) / features.area END AS price_per_m2,
         coalesce(price.period = 'monthly', false) OR coalesce(list_contains(categories, 'Cho thuê'), false) AS is_rent
  FROM current_listings WHERE url IS NOT NULL AND url_ok)
