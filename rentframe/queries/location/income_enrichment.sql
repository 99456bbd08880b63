WITH names AS (
    SELECT ite_add_city_name AS name FROM listings UNION SELECT ite_add_neighborhood_name FROM listings
    UNION SELECT city_name FROM neighborhood_incomes UNION SELECT neighborhood_name FROM neighborhood_incomes
), folded AS (
    SELECT name, strip_accents(lower(regexp_replace(name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))) AS plain
    FROM names
), ads AS (
    SELECT row_id, year, c.plain AS city, b.plain AS neighborhood
    FROM listings
    LEFT JOIN folded c ON c.name = ite_add_city_name
    LEFT JOIN folded b ON b.name = ite_add_neighborhood_name
), figures AS (
    SELECT record_id, survey_year, mean_income, c.plain AS city, b.plain AS neighborhood
    FROM neighborhood_incomes JOIN folded c ON c.name = city_name JOIN folded b ON b.name = neighborhood_name
    WHERE NOT isnan(mean_income)
)
SELECT row_id, record_id, survey_year, mean_income
FROM ads a LEFT JOIN figures f ON f.city = a.city AND f.neighborhood = a.neighborhood AND survey_year <= year
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY survey_year DESC, record_id DESC) = 1
