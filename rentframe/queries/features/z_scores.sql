-- uses: numeric_values($table), numeric_values(clean_listings)
-- The continuous features of a clean table as z-scores of the development set.
WITH moments AS (
    SELECT column_name, favg(value) AS mean, stddev_samp(value) AS std
    FROM numeric_values(clean_listings)
    GROUP BY column_name
    HAVING min(value) < max(value)
), scores AS (
    SELECT row_id, column_name, (value - mean) / std AS z
    FROM numeric_values($table) JOIN moments USING (column_name)
)
SELECT row_id,
       max(z) FILTER (column_name = 'id_grid') AS id_grid,
       max(z) FILTER (column_name = 'stotalm2') AS stotalm2,
       max(z) FILTER (column_name = 'sconstrm2') AS sconstrm2,
       max(z) FILTER (column_name = 'antiguedad') AS antiguedad,
       max(z) FILTER (column_name = 'longitude') AS longitude,
       max(z) FILTER (column_name = 'latitude') AS latitude
FROM $table LEFT JOIN scores USING (row_id)
GROUP BY row_id
