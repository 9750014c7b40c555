-- Stored coordinates classified, first matching status wins.
SELECT snapshot_id, location.coordinates.latitude AS latitude, location.coordinates.longitude AS longitude,
  CASE
    WHEN location.coordinates.latitude IS NULL OR location.coordinates.longitude IS NULL THEN 'missing'
    WHEN location.coordinates.latitude NOT BETWEEN -90 AND 90
      OR location.coordinates.longitude NOT BETWEEN -180 AND 180 THEN 'out_of_range'
    WHEN location.coordinates.latitude = 0 AND location.coordinates.longitude = 0 THEN 'zero'
    WHEN location.coordinates.latitude BETWEEN 100 AND 115
      AND location.coordinates.longitude BETWEEN 5 AND 25 THEN 'swapped'
    ELSE 'ok' END AS status
FROM listing_snapshots
WHERE location.coordinates IS NOT NULL
