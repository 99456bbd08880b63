-- uses: feature_variants, feature_histograms
WITH curves AS (
    SELECT column_name, variant, count(*) AS size, min(value) AS low, max(value) AS high,
           stddev_samp(value) * pow(count(*), -0.2) AS h
    FROM feature_variants
    GROUP BY column_name, variant
    HAVING low < high
), bins AS (
    SELECT column_name, variant, count(*) AS n_bins FROM feature_histograms GROUP BY ALL
), points AS (
    SELECT column_name, variant, size, h, (high - low) / n_bins AS width, point, low + point * (high - low) / 199 AS x
    FROM (SELECT *, unnest(range(200))::INTEGER AS point FROM curves JOIN bins USING (column_name, variant))
), weighted AS (
    SELECT column_name, variant, value, count(*) AS weight FROM feature_variants GROUP BY ALL
), sums AS (
    SELECT column_name, variant, point, x, size * width AS scale,
           fsum(weight * exp(-pow((x - value) / h, 2) / 2) / (size * h * sqrt(2 * pi()))) AS raw
    FROM points JOIN weighted USING (column_name, variant)
    GROUP BY ALL
)
SELECT column_name, variant, point, x,
       if(raw < 1e-12 * max(raw) OVER (PARTITION BY column_name, variant), 0, raw) AS density,
       density * scale AS height
FROM sums
