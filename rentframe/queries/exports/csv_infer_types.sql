-- uses: export_fields, source_columns
WITH counts AS (
    SELECT c.column_name, c.position,
           count(line_id) - count(text) AS n_missing,
           count(try_cast(text AS BIGINT)) FILTER (regexp_full_match(text, '-?[0-9]+')) AS n_integer,
           count(number) - n_integer AS n_decimal,
           count(text) - count(number) AS n_text
    FROM source_columns c LEFT JOIN export_fields USING (column_name)
    GROUP BY c.column_name, c.position
)
SELECT column_name, position,
       CASE WHEN n_text > 0 THEN 'string' WHEN n_integer > 0 AND n_decimal = 0 THEN 'bigint' ELSE 'double' END
           AS inferred_type,
       n_missing, n_integer, n_decimal, n_text
FROM counts
