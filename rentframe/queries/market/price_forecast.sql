-- uses: city_trends
SELECT city, make_date(2023, ahead, 1) AS forecast_month, n_months,
       exp(intercept + slope * (24 + ahead)) - 1 AS predicted_price,
       100 * (exp(12 * slope) - 1) AS yearly_change_pct
FROM city_trends
