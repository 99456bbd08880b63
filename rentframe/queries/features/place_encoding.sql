-- uses: priced_ads
WITH overall AS (
    SELECT avg(ln(1 + price)) FROM priced_ads
), cities AS (
    SELECT city, (sum(ln(1 + price)) + 20 * (FROM overall)) / (count(*) + 20) AS code
    FROM priced_ads
    GROUP BY city
), neighborhoods AS (
    SELECT city, neighborhood, (sum(ln(1 + price)) + 20 * any_value(c.code)) / (count(*) + 20) AS code,
           count(*) AS n
    FROM priced_ads JOIN cities c USING (city)
    GROUP BY city, neighborhood
)
SELECT id, coalesce(c.code, (FROM overall)) AS city_code,
       coalesce(b.code, c.code, (FROM overall)) AS neighborhood_code, coalesce(b.n, 0) AS n_support
FROM holdout_listings
LEFT JOIN cities c ON c.city = ite_add_city_name
LEFT JOIN neighborhoods b ON b.city = ite_add_city_name AND b.neighborhood = ite_add_neighborhood_name
