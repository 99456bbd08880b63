-- uses: binned(price_variants)
SELECT * EXCLUDE (column_name) FROM binned(price_variants)
