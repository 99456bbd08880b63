-- uses: upsert_current_ads
SELECT ite_add_state_name AS zone_name, count(*) AS n_active, count(*) FILTER (precio_pesos > 0) AS n_priced,
       avg(CASE WHEN precio_pesos > 0 THEN ln(1 + precio_pesos) END) AS mean_log_price
FROM upsert_current_ads
GROUP BY zone_name
