-- A row per id and non-null value of the ten numeric features and the rent of a clean table.
UNPIVOT (
    SELECT row_id, id_grid::DOUBLE AS id_grid, stotalm2, sconstrm2, dormitorios, banos, ambientes, antiguedad,
           cocheras, longitude, latitude, precio_pesos_constantes
    FROM $table
) ON COLUMNS(* EXCLUDE (row_id)) INTO NAME column_name VALUE value
