-- uses: value_counts($table)
-- Summary statistics of each column of a table but its id.
WITH numbers AS (
    SELECT column_name, avg(number) AS mean,
           if(min(number) = max(number) AND count(*) > 1, 0, stddev_samp(number)) AS std,
           min(number) AS min_value, quantile_cont(number, 0.25) AS q1, median(number) AS median,
           quantile_cont(number, 0.75) AS q3, max(number) AS max_value
    FROM (SELECT column_name, number, unnest(range(n)) FROM value_counts($table) WHERE number IS NOT NULL)
    GROUP BY column_name
), counts AS (
    SELECT column_name, coalesce(sum(c.n) FILTER (value IS NOT NULL), 0)::BIGINT AS n,
           if(is_numeric, NULL, count(value)) AS n_unique,
           first(value ORDER BY c.n DESC, value) FILTER (value IS NOT NULL AND NOT is_numeric) AS top_value,
           max(c.n) FILTER (value IS NOT NULL AND NOT is_numeric) AS top_count
    FROM value_counts($table) c
    GROUP BY column_name, is_numeric
)
SELECT column_name, n, mean, std, min_value, q1, median, q3, max_value, n_unique, top_value, top_count
FROM counts LEFT JOIN numbers USING (column_name)
