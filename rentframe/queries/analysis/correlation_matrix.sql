-- uses: correlations(clean_listings)
SELECT * FROM correlations(clean_listings)
