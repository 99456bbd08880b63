-- How often each value, as text, occurs in each column of a table but its id.
-- Null is a value too, and is listed for every column even if it never occurs.
WITH cells AS (
    UNPIVOT (
        SELECT row_id, {
            'text': COLUMNS(* EXCLUDE (row_id))::VARCHAR,
            'is_numeric': typeof(COLUMNS(* EXCLUDE (row_id))) NOT IN ('VARCHAR', 'BOOLEAN')
        } AS "\0"
        FROM (SELECT * FROM $table UNION ALL BY NAME SELECT NULL AS row_id)
    ) ON COLUMNS(* EXCLUDE (row_id)) INTO NAME column_name VALUE cell
)
SELECT column_name, if(cell.is_numeric AND cell.text = '-0.0', '0.0', cell.text) AS value, cell.is_numeric,
       CASE WHEN cell.is_numeric THEN try_cast(cell.text AS DOUBLE) END AS number, count(row_id) AS n
FROM cells
GROUP BY ALL
