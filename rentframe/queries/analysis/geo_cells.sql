-- uses: geo_points
SELECT lon, lat, count(*) AS n, avg(color_value) AS mean_color_value FROM geo_points GROUP BY lon, lat
