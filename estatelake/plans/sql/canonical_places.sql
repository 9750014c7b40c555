-- Aliased district and city names replaced by canonical ones.
SELECT s.snapshot_id,
       coalesce(d.canonical, nfc_normalize(trim(s.location.district))) AS district,
       coalesce(c.canonical, nfc_normalize(trim(s.location.city))) AS city
FROM listing_snapshots s
LEFT JOIN place_aliases d ON d.level = 'district' AND d.alias = nfc_normalize(trim(s.location.district))
LEFT JOIN place_aliases c ON c.level = 'city' AND c.alias = nfc_normalize(trim(s.location.city))
