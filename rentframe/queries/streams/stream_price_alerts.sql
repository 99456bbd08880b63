-- uses: raw_ads
WITH ads AS (
    SELECT row_id, ite_add_state_name AS zone_name, ambientes, precio_pesos_constantes AS price, year,
           ln(1 + precio_pesos_constantes) AS y
    FROM raw_ads
    WHERE precio_pesos_constantes > 0 AND ambientes > 0
), fences AS (
    SELECT zone_name, ambientes, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM ads
    WHERE year = 2021
    GROUP BY zone_name, ambientes
    HAVING count(*) >= 20
)
SELECT row_id, zone_name, ambientes, price, if(y < low, 'low', 'high') AS side,
       exp(if(y < low, low, high)) - 1 AS fence_price
FROM ads JOIN fences USING (zone_name, ambientes)
WHERE year = 2022 AND y NOT BETWEEN low AND high
