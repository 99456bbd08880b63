-- The box statistics of each column and state of a table of values.
WITH quartiles AS (
    SELECT column_name, state, count(*) AS n, quantile_cont(value, 0.25) AS q1, median(value) AS median,
           quantile_cont(value, 0.75) AS q3
    FROM $table
    GROUP BY ALL
), whiskers AS (
    SELECT column_name, state, n, q1, median, q3,
           least(q1, min(value) FILTER (value >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
           greatest(q3, max(value) FILTER (value <= q3 + 1.5 * (q3 - q1))) AS whisker_high
    FROM quartiles JOIN $table USING (column_name, state)
    GROUP BY column_name, state, n, q1, median, q3
)
SELECT w.*, count(*) FILTER (value NOT BETWEEN whisker_low AND whisker_high) AS n_outliers
FROM whiskers w JOIN $table USING (column_name, state)
GROUP BY ALL
