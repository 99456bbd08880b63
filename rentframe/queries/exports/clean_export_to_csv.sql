-- uses: cleaned(distinct_export_ads)
SELECT * EXCLUDE (row_id) FROM cleaned(distinct_export_ads)
