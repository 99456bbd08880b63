-- uses: raw_ads
SELECT row_id, id_grid, longitude, latitude, precio_pesos_constantes
FROM raw_ads
WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND precio_pesos_constantes IS NOT NULL
