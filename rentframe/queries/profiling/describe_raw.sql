-- uses: described(dedup_rows)
SELECT * FROM described(dedup_rows)
