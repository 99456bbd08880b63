-- uses: capped_counts(clean_listings)
SELECT * FROM capped_counts(clean_listings)
