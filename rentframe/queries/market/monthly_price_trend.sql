-- uses: priced_ads
WITH months AS (
    SELECT zone_name, year, mes_listing, count(*) AS n, median(price) AS median_price,
           12 * year::BIGINT + mes_listing AS t
    FROM priced_ads
    WHERE zone_name IS NOT NULL AND year IS NOT NULL AND mes_listing IS NOT NULL
    GROUP BY ALL
)
SELECT m.* EXCLUDE (t), 100 * (m.median_price / last_month.median_price - 1) AS month_change_pct,
       100 * (m.median_price / last_year.median_price - 1) AS year_change_pct
FROM months m
LEFT JOIN months last_month ON last_month.zone_name = m.zone_name AND last_month.t = m.t - 1
LEFT JOIN months last_year ON last_year.zone_name = m.zone_name AND last_year.t = m.t - 12
