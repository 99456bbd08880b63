-- uses: raw_ads
SELECT * FROM raw_ads ORDER BY row_id LIMIT 5
