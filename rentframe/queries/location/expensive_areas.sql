-- uses: priced_ads, touching_cells
WITH RECURSIVE ads AS (
    SELECT id_grid, price FROM priced_ads SEMI JOIN grid_cells USING (id_grid)
), expensive AS (
    SELECT id_grid, median(price) AS median_price
    FROM ads
    GROUP BY id_grid
    HAVING median_price > (SELECT median(price) FROM ads)
), links AS MATERIALIZED (
    SELECT *
    FROM touching_cells
    WHERE cell IN (SELECT id_grid FROM expensive) AND neighbour IN (SELECT id_grid FROM expensive)
), reached(id_grid, origin) AS (
    SELECT id_grid, id_grid FROM expensive WHERE id_grid NOT IN (SELECT cell FROM links WHERE neighbour < cell)
    UNION
    SELECT neighbour, origin FROM reached JOIN links ON cell = id_grid WHERE neighbour > origin
)
SELECT id_grid, median_price, min(origin) AS area_id, count(*) OVER (PARTITION BY min(origin)) AS area_cells
FROM expensive JOIN reached USING (id_grid)
GROUP BY id_grid, median_price
