-- uses: first_pass(dedup_rows)
SELECT * FROM first_pass(dedup_rows)
