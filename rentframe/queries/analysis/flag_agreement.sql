-- uses: parsed(dedup_rows)
WITH answers AS (
    FROM (SELECT * EXCLUDE (age, listed) FROM parsed(dedup_rows) UNION ALL BY NAME SELECT NULL AS row_id)
    UNPIVOT INCLUDE NULLS (answer FOR flag IN (COLUMNS(* EXCLUDE (row_id))))
)
SELECT a.flag AS flag_a, b.flag AS flag_b,
       count(*) FILTER (a.answer AND b.answer) AS n_both,
       count(*) FILTER (a.answer AND NOT b.answer) AS n_only_a,
       count(*) FILTER (NOT a.answer AND b.answer) AS n_only_b,
       count(*) FILTER (NOT a.answer AND NOT b.answer) AS n_neither,
       nullif(corr(a.answer::INTEGER, b.answer::INTEGER), 'NaN') AS phi
FROM answers a JOIN answers b ON a.row_id IS NOT DISTINCT FROM b.row_id AND a.flag < b.flag
GROUP BY ALL
