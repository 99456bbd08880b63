-- uses: snap_ads_to_grid
WITH last_offers AS (
    SELECT *, date_trunc('month', event_ts)::DATE AS listing_month
    FROM ad_events
    WHERE event_type IN ('publish', 'edit') AND event_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ad_id, listing_month ORDER BY event_ts DESC, event_id DESC) = 1
), levels AS (
    SELECT * FROM price_index WHERE index_value > 0 AND NOT isnan(index_value)
)
SELECT ad_id, listing_month, event_id, id_grid, ite_add_state_name,
       if(isnan(stotalm2), NULL, stotalm2) AS stotalm2, ambientes,
       if(isnan(precio_pesos), NULL, precio_pesos) * (SELECT arg_max(index_value, index_month) FROM levels)
           / index_value AS precio_pesos_constantes
FROM last_offers
JOIN snap_ads_to_grid USING (ad_id, event_id)
ASOF LEFT JOIN levels ON listing_month >= index_month
