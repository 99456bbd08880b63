-- uses: priced_ads
WITH block_rows AS (
    SELECT id_grid, unnest(range(grid_row - 2, grid_row + 3)) AS grid_row, grid_col FROM grid_cells
), blocks AS (
    SELECT id_grid, grid_row, unnest(range(grid_col - 2, grid_col + 3)) AS grid_col FROM block_rows
), ads AS (
    SELECT id_grid AS own_cell, grid_row, grid_col, price FROM priced_ads JOIN grid_cells USING (id_grid)
)
SELECT id_grid, count(*) FILTER (own_cell = id_grid) AS n_own, count(price) AS n_block,
       avg(ln(1 + price)) AS mean_log_price
FROM blocks LEFT JOIN ads USING (grid_row, grid_col)
GROUP BY id_grid
