-- uses: drop_null_rows
SELECT * EXCLUDE (id_grid) FROM drop_null_rows ORDER BY md5('42:' || row_id), row_id LIMIT 1000
