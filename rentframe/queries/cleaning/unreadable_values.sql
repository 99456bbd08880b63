-- uses: parsed(raw_ads)
WITH as_written AS (
    UNPIVOT (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM raw_ads)
    ON COLUMNS(* EXCLUDE (row_id)) INTO NAME column_name VALUE value
), as_read AS (
    UNPIVOT (
        SELECT row_id, COLUMNS(* EXCLUDE (row_id)) IS NULL AS "\0"
        FROM (SELECT * RENAME (age AS antiguedad, listed AS meslisting) FROM parsed(raw_ads))
    ) ON COLUMNS(* EXCLUDE (row_id)) INTO NAME column_name VALUE is_lost
)
SELECT column_name, value, count(*) AS n, min(row_id) AS first_row_id
FROM as_written JOIN as_read USING (row_id, column_name)
WHERE is_lost
GROUP BY ALL
