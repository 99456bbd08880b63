-- uses: clean_listings
SELECT row_id, CASE WHEN COLUMNS(* EXCLUDE (row_id)) > -1 THEN ln(1 + COLUMNS(* EXCLUDE (row_id))) END AS "\0"
FROM (SELECT row_id, precio_pesos_constantes, stotalm2, sconstrm2, antiguedad FROM clean_listings)
