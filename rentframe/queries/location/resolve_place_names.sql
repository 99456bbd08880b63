-- uses: clean_listings
WITH ads AS (
    SELECT row_id, id_grid, ite_add_city_name AS city, ite_add_neighborhood_name AS neighborhood,
           [
               nullif(strip_accents(lower(regexp_replace(name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))), '')
               FOR name IN [ite_add_city_name, ite_add_neighborhood_name]
           ] AS folded,
           folded[1] AS c, folded[2] AS b
    FROM clean_listings
), cities AS (
    SELECT c, city FROM ads GROUP BY c, city QUALIFY row_number() OVER (PARTITION BY c ORDER BY count(*) DESC, city) = 1
), frequent AS (
    SELECT c, b, neighborhood
    FROM ads
    GROUP BY c, b, neighborhood
    QUALIFY row_number() OVER (PARTITION BY c, b ORDER BY count(*) DESC, neighborhood) = 1
        AND sum(count(*)) OVER (PARTITION BY c, b) >= 5
), leaders AS (
    SELECT id_grid, c, b, cities.city, frequent.neighborhood
    FROM ads JOIN frequent USING (c, b) JOIN cities USING (c)
    WHERE id_grid IS NOT NULL
    GROUP BY id_grid, c, b, cities.city, frequent.neighborhood
    QUALIFY row_number() OVER (PARTITION BY id_grid ORDER BY count(*) DESC, cities.city, frequent.neighborhood) = 1
)
SELECT row_id, coalesce(own.city, leaders.city) AS city,
       coalesce(own.neighborhood, leaders.neighborhood) AS neighborhood,
       CASE WHEN own.city IS NOT NULL THEN 'name' WHEN leaders.city IS NOT NULL THEN 'cell' ELSE 'unresolved' END
           AS method
FROM ads
LEFT JOIN (SELECT DISTINCT * EXCLUDE (id_grid) FROM leaders) own USING (c, b)
LEFT JOIN leaders USING (id_grid)
