-- uses: raw_ads
SELECT min(row_id) AS row_id, * EXCLUDE (row_id) FROM raw_ads GROUP BY ALL
