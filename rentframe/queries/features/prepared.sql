-- uses: logged_values($table), fit_preprocessing
-- A clean table transformed with the parameters of the development set.
WITH capped AS (
    SELECT *, CASE WHEN value < lower_bound THEN lower_bound WHEN value > upper_bound THEN upper_bound
                   ELSE value END AS clipped
    FROM logged_values($table) JOIN fit_preprocessing USING (column_name)
), by_row AS (
    SELECT row_id, map(list(column_name), list(clipped)) AS x,
           map(list(column_name), list((clipped - mean) / nullif(std, 0))) AS z
    FROM capped
    GROUP BY row_id
)
SELECT t.* REPLACE (
           z['id_grid'] AS id_grid, z['stotalm2'] AS stotalm2, z['sconstrm2'] AS sconstrm2,
           z['antiguedad'] AS antiguedad, z['longitude'] AS longitude, z['latitude'] AS latitude,
           x['dormitorios'] AS dormitorios, x['banos'] AS banos, x['ambientes'] AS ambientes,
           x['cocheras'] AS cocheras,
           CASE WHEN precio_pesos_constantes > -1 THEN ln(1 + precio_pesos_constantes) END
               AS precio_pesos_constantes
       ),
       coalesce(businesscenter OR recepcion OR estacionamiento OR jacuzzi OR canchatennis, false)
           AS luxuryamenities
FROM $table t LEFT JOIN by_row USING (row_id)
