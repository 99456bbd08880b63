-- uses: z_scores(clean_holdout_ads)
SELECT * RENAME (row_id AS id) FROM z_scores(clean_holdout_ads)
