-- uses: clean_listings
WITH clipped AS (
    SELECT row_id, longitude AS lon, latitude AS lat,
           least(greatest(precio_pesos_constantes, quantile_cont(precio_pesos_constantes, 0.05) OVER ()),
                 quantile_cont(precio_pesos_constantes, 0.99) OVER ()) AS price
    FROM clean_listings
    WHERE precio_pesos_constantes IS NOT NULL
)
SELECT row_id, lon, lat, ln(1 + price) AS color_value
FROM clipped
WHERE lon IS NOT NULL AND lat IS NOT NULL AND price > -1
