-- uses: numeric_values(clean_listings)
-- The rent as it is, clipped and logged, to be binned automatically.
WITH prices AS (
    SELECT column_name, value, NULL AS bins, quantile_cont(value, [0.05, 0.95]) OVER () AS bounds
    FROM numeric_values(clean_listings)
    WHERE column_name = 'precio_pesos_constantes'
)
SELECT column_name, 'plain' AS variant, value, bins FROM prices
UNION ALL SELECT column_name, 'clipped', least(greatest(value, bounds[1]), bounds[2]), bins FROM prices
UNION ALL SELECT column_name, 'log', ln(1 + value), bins FROM prices WHERE value > -1
