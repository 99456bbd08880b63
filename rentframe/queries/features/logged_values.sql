-- uses: numeric_values($table)
-- The numeric features of a clean table, with the surfaces and the age as ln(1 + x).
SELECT row_id, column_name,
       CASE WHEN column_name NOT IN ('stotalm2', 'sconstrm2', 'antiguedad') THEN value
            WHEN value > -1 THEN ln(1 + value) END AS value
FROM numeric_values($table)
WHERE column_name <> 'precio_pesos_constantes'
