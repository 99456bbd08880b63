-- uses: numeric_values(clean_listings)
-- The values that get a box plot each.
SELECT column_name, '' AS state, value
FROM numeric_values(clean_listings)
WHERE column_name NOT IN ('id_grid', 'longitude', 'latitude')
