-- uses: logged_values(clean_listings)
WITH steps(column_name, is_capped, is_scaled) AS (
    VALUES ('dormitorios', true, false), ('banos', true, false), ('ambientes', true, false),
           ('cocheras', true, false), ('stotalm2', true, true), ('sconstrm2', true, true),
           ('id_grid', false, true), ('antiguedad', false, true), ('longitude', false, true),
           ('latitude', false, true)
), bounds AS (
    SELECT column_name, is_scaled,
           quantile_cont(value, 0.01) FILTER (is_capped) AS lower_bound,
           quantile_cont(value, 0.99) FILTER (is_capped) AS upper_bound
    FROM steps LEFT JOIN logged_values(clean_listings) USING (column_name)
    GROUP BY ALL
), capped AS (
    SELECT column_name, lower_bound, upper_bound,
           CASE WHEN NOT is_scaled THEN NULL WHEN value < lower_bound THEN lower_bound
                WHEN value > upper_bound THEN upper_bound ELSE value END AS x
    FROM bounds LEFT JOIN logged_values(clean_listings) USING (column_name)
)
SELECT column_name, lower_bound, upper_bound, favg(x) AS mean,
       if(min(x) = max(x) AND count(x) > 1, 0, stddev_samp(x)) AS std
FROM capped
GROUP BY ALL
