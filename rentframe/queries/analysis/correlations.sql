-- uses: numeric_values($table)
-- The correlation of every ordered pair of the ten numeric features and the rent of a table.
WITH names AS (
    SELECT unnest([
        'id_grid', 'stotalm2', 'sconstrm2', 'dormitorios', 'banos', 'ambientes', 'antiguedad', 'cocheras',
        'longitude', 'latitude', 'precio_pesos_constantes'
    ]) AS name
), pairs AS (
    SELECT name AS column_x, unnest((SELECT list(name) FROM names)) AS column_y FROM names
), measured AS (
    SELECT x.column_name AS column_x, y.column_name AS column_y, count(*) AS n,
           CASE WHEN min(x.value) < max(x.value) AND min(y.value) < max(y.value)
                THEN corr(x.value, y.value) END AS corr
    FROM numeric_values($table) x JOIN numeric_values($table) y USING (row_id)
    GROUP BY ALL
)
SELECT column_x, column_y, coalesce(n, 0) AS n, corr FROM pairs LEFT JOIN measured USING (column_x, column_y)
