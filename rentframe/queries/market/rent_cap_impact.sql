-- uses: city_trends
SELECT city, make_date(2023, ahead, 1) AS forecast_month, cap_pct,
       exp(12 * slope) > 1 + cap_pct / 100 AS is_binding,
       exp(intercept + slope * (24 + ahead)) - 1 AS free_price,
       if(is_binding, exp(intercept + slope * 24) * pow(1 + cap_pct / 100, ahead / 12) - 1, free_price)
           AS capped_price,
       100 * (1 - capped_price / free_price) AS saving_pct
FROM (SELECT *, unnest([0, 2, 5])::DOUBLE AS cap_pct FROM city_trends)
