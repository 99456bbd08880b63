-- uses: export_records, source_columns
-- A row per field of each well-formed line: its text, null if missing, and the number that it spells.
WITH written AS (
    SELECT line_id, unnest(fields) AS field, generate_subscripts(fields, 1) AS position
    FROM export_records
    WHERE len(fields) = 45
), unquoted AS (
    SELECT line_id, position, if(field LIKE '"%', replace(field[2:-2], '""', '"'), field) AS field FROM written
)
SELECT line_id, position, column_name, data_type,
       if(field IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None'), NULL, field) AS text,
       CASE WHEN regexp_full_match(field, '-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?')
                 AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END AS number
FROM unquoted JOIN source_columns USING (position)
