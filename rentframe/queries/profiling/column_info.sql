-- uses: source_columns, value_counts(raw_ads)
SELECT column_name, position, data_type, coalesce(sum(n) FILTER (value IS NOT NULL), 0)::BIGINT AS n_non_null
FROM source_columns LEFT JOIN value_counts(raw_ads) USING (column_name)
GROUP BY ALL
