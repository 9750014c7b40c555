-- uses: current_listings
SELECT source, source_id, snapshot_id, title_clean, amount_vnd, c_city AS city, c_district AS district,
       features.area AS area, crawled_at
FROM current_listings WHERE url IS NOT NULL AND url_ok
