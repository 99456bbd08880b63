-- uses: place_distances
WITH nearest AS (
    SELECT *
    FROM place_distances
    WHERE kind IN ('rail_station', 'metro_station')
    QUALIFY row_number() OVER (PARTITION BY longitude, latitude ORDER BY distance_m, place_id) = 1
)
SELECT row_id, place_id, kind, distance_m FROM listings LEFT JOIN nearest USING (longitude, latitude)
