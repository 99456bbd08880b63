SELECT ad_id, event_id, event_ts, ite_add_state_name, ite_add_city_name, ite_add_neighborhood_name,
       if(isnan(stotalm2), NULL, stotalm2) AS stotalm2, ambientes,
       if(isnan(precio_pesos), NULL, precio_pesos) AS precio_pesos
FROM ad_events
WHERE event_type IN ('publish', 'edit', 'withdraw') AND event_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY event_ts DESC, event_id DESC) = 1
    AND event_type <> 'withdraw'
