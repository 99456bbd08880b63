-- uses: clean_listings
SELECT CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END AS "\0"
FROM (SELECT * EXCLUDE (row_id) FROM clean_listings)
