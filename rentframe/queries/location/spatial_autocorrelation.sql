-- uses: priced_ads, touching_cells
WITH means AS (
    SELECT year, id_grid, avg(ln(1 + price)) AS value
    FROM priced_ads SEMI JOIN grid_cells USING (id_grid)
    WHERE year IS NOT NULL
    GROUP BY ALL
), centred AS (
    SELECT *, value - avg(value) OVER (PARTITION BY year) AS z FROM means
), years AS (
    SELECT year, count(*) AS n_cells, if(max(value) - min(value) > 1e-12, sum(z * z), NULL) AS squares
    FROM centred
    GROUP BY year
), pairs AS (
    SELECT a.year, count(*) AS n_pairs, sum(a.z * b.z) AS products
    FROM touching_cells JOIN centred a ON a.id_grid = cell JOIN centred b ON b.id_grid = neighbour
    WHERE a.year = b.year AND cell < neighbour
    GROUP BY a.year
)
SELECT year, n_cells, coalesce(n_pairs, 0) AS n_pairs, n_cells / n_pairs * products / squares AS morans_i
FROM years LEFT JOIN pairs USING (year)
