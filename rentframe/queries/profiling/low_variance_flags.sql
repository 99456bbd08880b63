-- uses: value_frequencies
WITH answers AS (
    SELECT column_name,
           sum(if(lower(value) IN ('si', 'sí', 'yes'), n, 0))::BIGINT AS n_true,
           sum(if(lower(value) = 'no', n, 0))::BIGINT AS n_false
    FROM value_frequencies
    GROUP BY column_name
    HAVING bool_or(lower(value) IN ('si', 'sí', 'no'))
)
SELECT *, 100 * n_true / (n_true + n_false) AS true_pct, 100 * n_false / (n_true + n_false) AS false_pct,
       true_pct < 10 OR false_pct < 10 AS is_low_variance
FROM answers
