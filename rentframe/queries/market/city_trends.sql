-- uses: priced_ads
-- The line through each city's monthly medians of log rent, once for each month of 2023.
WITH months AS (
    SELECT city, 12 * (year - 2021) + mes_listing AS t, median(ln(1 + price)) AS y
    FROM priced_ads
    WHERE year IN (2021, 2022) AND mes_listing IS NOT NULL AND city IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT city, count(*)::INTEGER AS n_months, regr_slope(y, t) AS slope, regr_intercept(y, t) AS intercept,
       unnest(range(1, 13)) AS ahead
FROM months
GROUP BY city
HAVING n_months >= 12
