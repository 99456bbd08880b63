SELECT 'listings' AS table_name, count(*) AS n_rows,
       (SELECT count(*) - 1 FROM (DESCRIBE listings))::INTEGER AS n_columns
FROM listings
UNION ALL
SELECT 'holdout_listings', count(*), (SELECT count(*) - 1 FROM (DESCRIBE holdout_listings))::INTEGER
FROM holdout_listings
