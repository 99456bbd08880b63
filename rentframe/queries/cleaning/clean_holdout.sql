-- uses: cleaned(raw_holdout)
SELECT row_id AS id, * EXCLUDE (row_id, precio_pesos_constantes) FROM cleaned(raw_holdout)
