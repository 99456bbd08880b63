-- uses: csv_scan
SELECT min(line_id) AS row_id, * EXCLUDE (line_id) FROM csv_scan GROUP BY ALL
