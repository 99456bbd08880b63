-- uses: clean_listings
SELECT * EXCLUDE (row_id) FROM clean_listings
