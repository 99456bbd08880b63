-- uses: export_records, export_fields
WITH unreadable AS (
    SELECT line_id, arg_min(column_name, position) AS column_name
    FROM export_fields
    WHERE text IS NOT NULL AND data_type <> 'string' AND (
        number IS NULL
        OR (data_type <> 'double' AND number <> floor(number))
        OR (data_type = 'int' AND try_cast(text AS INTEGER) IS NULL)
        OR (data_type = 'bigint' AND try_cast(text AS BIGINT) IS NULL)
    )
    GROUP BY line_id
)
SELECT line_id, file_name, if(column_name IS NULL, 'bad_shape', 'bad_number') AS reason, column_name, line
FROM export_records LEFT JOIN unreadable USING (line_id)
WHERE column_name IS NOT NULL OR len(fields) IS DISTINCT FROM 45
