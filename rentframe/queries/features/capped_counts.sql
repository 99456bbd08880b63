-- uses: numeric_values($table), fit_preprocessing
-- The room and garage counts of a clean table, capped at the bounds of the development set.
WITH capped AS (
    SELECT row_id, column_name, least(greatest(value, lower_bound), upper_bound) AS x
    FROM numeric_values($table) JOIN fit_preprocessing USING (column_name)
)
SELECT row_id,
       max(x) FILTER (column_name = 'dormitorios') AS dormitorios,
       max(x) FILTER (column_name = 'banos') AS banos,
       max(x) FILTER (column_name = 'ambientes') AS ambientes,
       max(x) FILTER (column_name = 'cocheras') AS cocheras
FROM $table LEFT JOIN capped USING (row_id)
GROUP BY row_id
