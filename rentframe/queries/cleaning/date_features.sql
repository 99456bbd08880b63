-- uses: first_pass(raw_ads)
SELECT row_id, meses_desde_comienzo, mes_listing FROM first_pass(raw_ads)
