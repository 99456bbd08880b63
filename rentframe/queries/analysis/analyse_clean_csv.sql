-- uses: described(clean_csv_rows), correlations(clean_csv_rows), correlations(prepared_csv_rows)
WITH flags AS (
    UNPIVOT (
        SELECT precio_pesos_constantes AS y, median(y) OVER () AS overall, amoblado, businesscenter, gimnasio, laundry,
               calefaccion, aireac, recepcion, estacionamiento, jacuzzi, seguridad, pileta, canchatennis
        FROM prepared_csv_rows
    ) ON COLUMNS(* EXCLUDE (y, overall)) INTO NAME column_name VALUE is_true
), impacts AS (
    SELECT column_name, median(y) AS own, any_value(overall) AS overall FROM flags WHERE is_true GROUP BY ALL
), amenities AS (
    SELECT column_name, if(own IS NULL, 0, 100 * (own - overall) / nullif(overall, 0)) AS impact_pct
    FROM (DESCRIBE FROM clean_csv_rows) LEFT JOIN impacts USING (column_name)
    WHERE column_type = 'BOOLEAN' AND column_name <> 'sum'
)
SELECT column_name, d.n, mean, median, n_unique, top_value, plain.corr AS corr_plain,
       if(column_name IN ('dormitorios', 'banos', 'ambientes', 'cocheras'), NULL, prepared.corr) AS corr_prepared,
       impact_pct,
       (
           SELECT count(*) FILTER (longitude IS NOT NULL AND latitude IS NOT NULL AND clipped > -1)
           FROM (
               SELECT longitude, latitude, quantile_cont(precio_pesos_constantes, [0.05, 0.99]) OVER () AS bounds,
                      least(greatest(precio_pesos_constantes, bounds[1]), bounds[2]) AS clipped
               FROM clean_csv_rows
               WHERE precio_pesos_constantes IS NOT NULL
           )
       ) AS n_map_points
FROM described(clean_csv_rows) d
LEFT JOIN amenities USING (column_name)
LEFT JOIN correlations(clean_csv_rows) plain
    ON (plain.column_x, plain.column_y) = (column_name, 'precio_pesos_constantes')
LEFT JOIN correlations(prepared_csv_rows) prepared
    ON (prepared.column_x, prepared.column_y) = (column_name, 'precio_pesos_constantes')
