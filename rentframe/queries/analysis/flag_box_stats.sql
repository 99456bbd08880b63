-- uses: boxes(log_prices_by_flag)
SELECT * FROM boxes(log_prices_by_flag)
