-- uses: place_distances
WITH near AS (
    SELECT DISTINCT longitude, latitude, kind, x, y FROM place_distances WHERE distance_m <= 1000
), counts AS (
    SELECT row_id,
           count(*) FILTER (kind IN ('rail_station', 'metro_station')) AS n_stations,
           count(*) FILTER (kind = 'bus_stop') AS n_bus_stops,
           count(*) FILTER (kind = 'school') AS n_schools,
           count(*) FILTER (kind = 'park') AS n_parks,
           count(*) FILTER (kind = 'hospital') AS n_hospitals,
           count(*) FILTER (kind = 'mall') AS n_malls
    FROM listings LEFT JOIN near USING (longitude, latitude)
    WHERE abs(longitude) <= 180 AND abs(latitude) <= 90
    GROUP BY row_id
)
SELECT * FROM (SELECT row_id FROM listings) LEFT JOIN counts USING (row_id)
