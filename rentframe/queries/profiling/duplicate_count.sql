-- uses: dedup_rows
SELECT n_rows, n_distinct, n_rows - n_distinct AS n_duplicates
FROM (SELECT (SELECT count(*) FROM listings) AS n_rows, count(*) AS n_distinct FROM dedup_rows)
