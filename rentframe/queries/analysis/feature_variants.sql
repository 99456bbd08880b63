-- uses: numeric_values(clean_listings), numeric_values(build_features)
-- The numeric features as they are, clipped and prepared, to be binned automatically.
WITH plain AS (
    SELECT column_name, value, quantile_cont(value, [0.01, 0.99]) OVER (PARTITION BY column_name) AS bounds
    FROM numeric_values(clean_listings)
    WHERE column_name <> 'precio_pesos_constantes'
)
SELECT column_name, 'plain' AS variant, value, NULL AS bins FROM plain
UNION ALL SELECT column_name, 'clipped', least(greatest(value, bounds[1]), bounds[2]), NULL FROM plain
UNION ALL
SELECT column_name, 'prepared', value, NULL
FROM numeric_values(build_features)
WHERE column_name IN ('id_grid', 'stotalm2', 'sconstrm2', 'antiguedad', 'longitude', 'latitude')
