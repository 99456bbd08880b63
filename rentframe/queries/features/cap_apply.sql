-- uses: capped_counts(clean_holdout_ads)
SELECT * RENAME (row_id AS id) FROM capped_counts(clean_holdout_ads)
