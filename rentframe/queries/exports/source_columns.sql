-- The 45 columns of an exported ad.
SELECT column_name, (row_number() OVER ())::INTEGER AS position,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END
           AS data_type
FROM (DESCRIBE SELECT * EXCLUDE (row_id) FROM listings)
