-- uses: clean_listings
-- The clean ads with a price above zero, under the names that reports use.
SELECT * RENAME (
    precio_pesos_constantes AS price, ite_add_state_name AS zone_name, ite_add_city_name AS city,
    ite_add_neighborhood_name AS neighborhood
)
FROM clean_listings
WHERE precio_pesos_constantes > 0
