-- uses: logged_values(clean_holdout_ads), fit_preprocessing
WITH scored AS (
    SELECT *, (CASE WHEN value < lower_bound THEN lower_bound WHEN value > upper_bound THEN upper_bound
                    ELSE value END - mean) / nullif(std, 0) AS z
    FROM fit_preprocessing LEFT JOIN logged_values(clean_holdout_ads) USING (column_name)
)
SELECT column_name, count(value) AS n,
       if(lower_bound IS NULL, NULL, count(*) FILTER (value < lower_bound - 1e-9)) AS n_below,
       if(lower_bound IS NULL, NULL, count(*) FILTER (value > upper_bound + 1e-9)) AS n_above,
       avg(z) AS z_mean, stddev_samp(z) AS z_std
FROM scored
GROUP BY column_name, lower_bound
