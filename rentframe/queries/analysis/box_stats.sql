-- uses: boxes(box_values)
SELECT * EXCLUDE (state) FROM boxes(box_values)
