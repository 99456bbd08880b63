-- uses: cleaned(dedup_rows)
SELECT * FROM cleaned(dedup_rows)
