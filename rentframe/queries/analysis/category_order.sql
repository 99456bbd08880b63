-- uses: value_counts(raw_ads)
WITH counts AS (
    SELECT *, bool_and(regexp_full_match(value, '-?[0-9]+([.][0-9]+)?')) OVER (PARTITION BY column_name) AS by_number
    FROM value_counts(raw_ads)
    WHERE value IS NOT NULL
      AND column_name IN ('ambientes', 'antiguedad', 'areacine', 'ite_add_city_name', 'ite_add_neighborhood_name')
)
SELECT column_name, value, n,
       row_number() OVER (PARTITION BY column_name ORDER BY if(by_number, try_cast(value AS DOUBLE), -n), value)
           AS position
FROM counts
