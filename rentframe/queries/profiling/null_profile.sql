-- uses: profile_report, source_columns
SELECT column_name, n_null, 100 * n_null / nullif(n_rows, 0) AS null_pct
FROM profile_report JOIN source_columns USING (column_name)
WHERE data_type = 'string' AND column_name <> 'antiguedad'
