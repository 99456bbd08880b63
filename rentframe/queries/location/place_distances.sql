-- The distance from every distinct usable point of the ads to every usable place, by brute force.
WITH points AS (
    SELECT DISTINCT longitude, latitude FROM listings WHERE abs(longitude) <= 180 AND abs(latitude) <= 90
), usable_places AS (
    SELECT list({'place_id': place_id, 'kind': kind, 'x': longitude, 'y': latitude})
    FROM places
    WHERE abs(longitude) <= 180 AND abs(latitude) <= 90
)
SELECT *, 2 * 6371000 * asin(sqrt(least(1,
           pow(sin(radians(y - latitude) / 2), 2)
           + cos(radians(latitude)) * cos(radians(y)) * pow(sin(radians(x - longitude) / 2), 2)
       ))) AS distance_m
FROM (SELECT longitude, latitude, unnest((FROM usable_places), recursive := true) FROM points)
