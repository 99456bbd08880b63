-- uses: logged_values(clean_listings)
-- The logged surfaces and age, to be put in 30 bins.
SELECT column_name, 'log' AS variant, value, 30 AS bins
FROM logged_values(clean_listings)
WHERE column_name IN ('stotalm2', 'sconstrm2', 'antiguedad') AND value IS NOT NULL
