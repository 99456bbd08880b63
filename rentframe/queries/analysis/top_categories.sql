-- uses: value_counts(build_features)
WITH counts AS (
    SELECT *, count(*) OVER (PARTITION BY column_name) > 15 OR column_name LIKE 'ite%' AS by_count
    FROM value_counts(build_features)
    WHERE value IS NOT NULL AND column_name NOT IN (
        'id_grid', 'stotalm2', 'sconstrm2', 'antiguedad', 'longitude', 'latitude', 'precio_pesos_constantes',
        'ite_add_city_name', 'ite_add_neighborhood_name', 'sum', 'luxuryamenities'
    )
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY if(by_count, -n, 0), number, value) AS place
    FROM counts
)
SELECT column_name, place::INTEGER AS position, number AS value_number,
       if(is_numeric, NULL, value) AS value_text, n, false AS is_other
FROM ranked
WHERE place <= 15
UNION ALL
SELECT column_name, 16, NULL, 'Other', sum(n)::BIGINT, true FROM ranked WHERE place > 15 GROUP BY column_name
