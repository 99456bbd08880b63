-- uses: priced_ads
SELECT zone_name, city, neighborhood, count(*) AS n, median(price) AS median_price,
       median(price / stotalm2) AS median_price_m2,
       (row_number() OVER (PARTITION BY zone_name ORDER BY median_price_m2 DESC, city, neighborhood))::INTEGER
           AS position
FROM priced_ads
WHERE stotalm2 > 0 AND zone_name IS NOT NULL AND city IS NOT NULL AND neighborhood IS NOT NULL
GROUP BY zone_name, city, neighborhood
HAVING n >= 10
