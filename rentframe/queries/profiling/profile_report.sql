-- uses: source_columns, value_counts(dedup_rows)
SELECT column_name, position, (SELECT count(*) FROM listings) AS n_raw,
       coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_null,
       count(value) AS n_unique,
       100 * max(n) FILTER (value IS NOT NULL) / sum(n) AS top_pct
FROM source_columns LEFT JOIN value_counts(dedup_rows) USING (column_name)
GROUP BY column_name, position
