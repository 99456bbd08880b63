-- uses: prepared(clean_holdout_ads)
SELECT row_id AS id, * EXCLUDE (row_id, precio_pesos_constantes) FROM prepared(clean_holdout_ads)
