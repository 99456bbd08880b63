SELECT ite_add_state_name AS zone_name, date_trunc('week', event_ts)::DATE AS week_start, count(*) AS n_events,
       avg(ln(1 + precio_pesos)) AS mean_log_price
FROM (SELECT DISTINCT ON (event_id) * FROM ad_events)
WHERE event_type IN ('publish', 'edit') AND precio_pesos > 0 AND NOT isnan(precio_pesos)
  AND ite_add_state_name IS NOT NULL AND received_ts <= event_ts + INTERVAL 7 DAY
GROUP BY ALL
