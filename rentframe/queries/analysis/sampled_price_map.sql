-- uses: geo_points
SELECT * FROM geo_points ORDER BY md5('42:' || row_id), row_id LIMIT 5000
