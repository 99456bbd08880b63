-- uses: value_counts(dedup_rows)
SELECT column_name, value, n, 100 * n / (SELECT count(*) FROM dedup_rows) AS pct
FROM value_counts(dedup_rows)
WHERE NOT is_numeric AND column_name <> 'antiguedad' AND n > 0
