-- uses: parsed(dedup_rows)
-- Each ad's log rent under the state of each of its flags.
UNPIVOT (
    SELECT CASE WHEN price > -1 THEN ln(1 + price) END AS value,
           coalesce(MAP {true: 'True', false: 'False'}[COLUMNS(* EXCLUDE (row_id, age, listed, price))], 'Unknown')
               AS "\0"
    FROM parsed(dedup_rows)
    JOIN (SELECT row_id, precio_pesos_constantes AS price FROM dedup_rows) USING (row_id)
    WHERE price > -1
) ON COLUMNS(* EXCLUDE (value)) INTO NAME column_name VALUE state
