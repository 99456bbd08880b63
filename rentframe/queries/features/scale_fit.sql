-- uses: z_scores(clean_listings)
SELECT * FROM z_scores(clean_listings)
