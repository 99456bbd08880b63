-- uses: raw_ads, normalize_booleans
SELECT row_id, id_grid, ite_add_state_name, stotalm2, precio_pesos_constantes
FROM raw_ads
WHERE row_id IN (SELECT row_id FROM normalize_booleans WHERE pileta)
