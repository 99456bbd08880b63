-- uses: price_variants
WITH curves AS (
    SELECT variant, min(value) AS low, max(value) AS high, stddev_samp(value) * pow(count(*), -0.2) AS h
    FROM price_variants
    GROUP BY variant
    HAVING low < high
), points AS (
    SELECT variant, h, point, low + point * (high - low) / 199 AS x
    FROM (SELECT *, unnest(range(200))::INTEGER AS point FROM curves)
), heights AS (
    SELECT variant, point, x, avg(exp(-pow((x - value) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS height
    FROM points JOIN price_variants USING (variant)
    GROUP BY ALL
)
SELECT variant, point, x, if(height < 1e-12 * max(height) OVER (PARTITION BY variant), 0, height) AS density
FROM heights
