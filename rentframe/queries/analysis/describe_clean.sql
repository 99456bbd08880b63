-- uses: described(clean_listings)
SELECT * FROM described(clean_listings)
