-- uses: binned(logged_sizes)
SELECT * EXCLUDE (variant) FROM binned(logged_sizes)
