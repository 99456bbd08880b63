-- uses: priced_ads, nearest_station
WITH ads AS (
    SELECT zone_name, list_max([band FOR band IN [0, 250, 500, 1000, 2000] IF band <= distance_m]) AS band_from_m,
           price / stotalm2 AS price_m2, median(price / stotalm2) OVER (PARTITION BY zone_name) AS of_zone
    FROM priced_ads JOIN nearest_station USING (row_id)
    WHERE stotalm2 > 0 AND zone_name IS NOT NULL AND distance_m IS NOT NULL
)
SELECT zone_name, band_from_m, count(*) AS n, median(price_m2) AS median_price_m2,
       100 * (median_price_m2 / any_value(of_zone) - 1) AS impact_pct
FROM ads
GROUP BY zone_name, band_from_m
