-- Every ordered pair of different cells that touch at an edge or a corner.
WITH block_rows AS (
    SELECT id_grid, unnest(range(grid_row - 1, grid_row + 2)) AS grid_row, grid_col FROM grid_cells
), blocks AS (
    SELECT id_grid AS cell, grid_row, unnest(range(grid_col - 1, grid_col + 2)) AS grid_col FROM block_rows
)
SELECT cell, id_grid AS neighbour FROM blocks JOIN grid_cells USING (grid_row, grid_col) WHERE cell <> id_grid
