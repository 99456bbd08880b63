-- The histogram of each column and variant of a table of values.
WITH measured AS (
    SELECT column_name, variant, any_value(bins) AS wanted, count(*) AS size, favg(value) AS mean,
           min(value) AS low, max(value) - min(value) AS span,
           quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS spread
    FROM $table
    GROUP BY column_name, variant
), layout AS (
    SELECT column_name, variant, mean, if(span = 0, low - 0.5, low) AS start, if(span = 0, 1, span) AS width,
           if(span = 0, 1, coalesce(wanted, ceil(greatest(
               log2(size) + 1, least(span * cbrt(size) / (2 * nullif(spread, 0)), 2 * sqrt(size))
           ))))::INTEGER AS n_bins
    FROM measured
), counts AS (
    SELECT column_name, variant, least(floor((value - start) * n_bins / width + 1e-9), n_bins - 1) AS bin,
           count(*) AS n
    FROM $table JOIN layout USING (column_name, variant)
    GROUP BY ALL
)
SELECT column_name, variant, bin::INTEGER AS bin, start + bin * width / n_bins AS bin_lower,
       start + (bin + 1) * width / n_bins AS bin_upper, coalesce(n, 0) AS n, mean
FROM (SELECT *, unnest(range(n_bins)) AS bin FROM layout) LEFT JOIN counts USING (column_name, variant, bin)
