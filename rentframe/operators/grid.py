"""Spatial grid operations: point snapping, smoothing, autocorrelation and connected components.

A cell table has `id_grid`, a position (`grid_row`, `grid_col`), bounds (`west`, `east`, `south`, `north`)
and a centre (`longitude`, `latitude`). Rows are aggregated per cell before cells are joined to their
neighbours, which are found by equi-joins on a fixed set of offsets.
"""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentframe.functions.names import column, columns
from rentframe.functions.numbers import mean, number, total, has_multiple_values
from rentframe.operators.joins import Lookup
from rentframe.sources.workspace import checkpoint

CELL_ID_COLUMN = "id_grid"
POSITION_COLUMNS = ["grid_row", "grid_col"]

# Connected components are first computed in blocks of 2^6 x 2^6 cells. The block width grows by 2^4 times per pass.
_FIRST_BLOCK_BITS = 6
_BLOCK_GROWTH_BITS = 4


def snap_to_cells(
    points_df: DataFrame, cells_df: DataFrame, coordinates: tuple[str, str]
) -> DataFrame:
    """Replace each row's coordinates with the id and centre of the containing cell, or null if there is none.

    West and south bounds are inclusive. If cells overlap, the lowest id is used. The non-coordinate columns must
    include a unique key, because rows that match on all of them are deduplicated.
    """
    # Use the root mean square cell size as the tile size, so each cell overlaps only a few tiles on average.
    cells_df = cells_df.where(
        "west < east AND south < north AND NOT isnan(east + north)"
    )
    width, height = cells_df.selectExpr(
        "ifnull(sqrt(avg(pow(east - west, 2))), 1D)",
        "ifnull(sqrt(avg(pow(north - south, 2))), 1D)",
    ).first()

    def explode_tiles(lower_col: str, upper_col: str, tile_size: float) -> Column:
        return F.explode(
            F.sequence(
                F.floor(F.col(lower_col) / tile_size),
                F.floor(F.col(upper_col) / tile_size),
            )
        )

    tiled_cells_df = (
        cells_df.select(
            CELL_ID_COLUMN, "west", "east", "south", "north", "longitude", "latitude"
        )
        .withColumn("_tile_x", explode_tiles("west", "east", width))
        .withColumn("_tile_y", explode_tiles("south", "north", height))
    )
    x, y = map(number, coordinates)
    in_bounds = (
        (x >= F.col("west"))
        & (x < F.col("east"))
        & (y >= F.col("south"))
        & (y < F.col("north"))
    )
    return (
        Lookup(tiled_cells_df, ["_tile_x", "_tile_y"])
        .join(
            points_df.withColumns(
                {"_tile_x": F.floor(x / width), "_tile_y": F.floor(y / height)}
            ),
            where=in_bounds,
        )
        .groupBy(columns(name for name in points_df.columns if name not in coordinates))
        .agg(
            F.min(CELL_ID_COLUMN).alias(CELL_ID_COLUMN),
            *[
                F.min_by(name, CELL_ID_COLUMN).alias(name)
                for name in ("longitude", "latitude")
            ],
        )
    )


def smooth_over_cells(
    df: DataFrame, cells_df: DataFrame, value: Column, radius: int
) -> DataFrame:
    """Return (id_grid, n_own, n_block, mean) for every cell, averaging `value` over the rows in its neighbourhood.

    The neighbourhood is the cell itself and all cells within `radius` grid rows and columns of it.
    """
    sums_df = df.groupBy(CELL_ID_COLUMN).agg(
        F.count(value).alias("_rows"), F.sum(value).alias("_sum")
    )
    positions_df = cells_df.select(CELL_ID_COLUMN, *POSITION_COLUMNS)
    neighbours_df = _explode_neighbourhood(
        sums_df.join(positions_df, CELL_ID_COLUMN), radius
    ).withColumnRenamed(CELL_ID_COLUMN, "_source")
    return (
        positions_df.join(neighbours_df, POSITION_COLUMNS, "left")
        .groupBy(CELL_ID_COLUMN, *POSITION_COLUMNS)
        .agg(
            total(F.col("_rows"), F.col("_source") == F.col(CELL_ID_COLUMN)).alias(
                "n_own"
            ),
            total(F.col("_rows")).alias("n_block"),
            F.expr("try_divide(sum(_sum), sum(_rows)) AS mean"),
        )
        .drop(*POSITION_COLUMNS)
    )


def morans_i(
    df: DataFrame, cells_df: DataFrame, value: Column, by: Sequence[str]
) -> DataFrame:
    """Return (*by, n_cells, n_pairs, morans_i): the spatial autocorrelation of cell means per non-null group.

    Moran's I is near 1 when similar values cluster and near 0 when they are randomly distributed. It is null
    if no cells are adjacent or all cells have the same value.
    """
    means_df = (
        df.groupBy(*columns(by), CELL_ID_COLUMN)
        .agg(mean(value).alias("_value"))
        .dropna()
    )
    cell_values_df = checkpoint(
        means_df.join(
            cells_df.select(CELL_ID_COLUMN, *POSITION_COLUMNS), CELL_ID_COLUMN
        )
    )
    group_stats_df = cell_values_df.groupBy(columns(by)).agg(
        F.count("*").alias("n_cells"),
        F.avg("_value").alias("_mean"),
        F.when(has_multiple_values(F.col("_value")), F.var_pop("_value")).alias(
            "_variance"
        ),
    )
    stats_lookup = Lookup(group_stats_df, by)
    centred_df = stats_lookup.join(cell_values_df, "inner").withColumn(
        "_z", F.expr("_value - _mean")
    )
    pair_stats_df = (
        _adjacent_cell_pairs(centred_df, ["_z"], by)
        .groupBy(columns(by))
        .agg(F.count("*").alias("_pairs"), F.expr("avg(a._z * b._z) AS _covariance"))
    )
    return stats_lookup.table.join(pair_stats_df, list(by), "left").select(
        *columns(by),
        "n_cells",
        F.expr("ifnull(_pairs, 0) AS n_pairs"),
        F.expr("try_divide(_covariance, _variance) AS morans_i"),
    )


def connected_areas(cells_df: DataFrame) -> DataFrame:
    """Label connected components of adjacent cells with `area_id` (lowest cell id) and `area_cells` (cell count).

    Components are first computed in parallel within small blocks of the grid. Each later pass uses larger blocks
    to merge components across the previous block boundaries, and processes only the edges that cross them. The
    number of passes depends only on the grid's extent, not on the size or shape of a component.
    """
    cells_df = checkpoint(cells_df)
    min_row, min_col, span = cells_df.selectExpr(
        "ifnull(min(grid_row), 0)",
        "ifnull(min(grid_col), 0)",
        "ifnull(greatest(bigint(max(grid_row)) - min(grid_row), bigint(max(grid_col)) - min(grid_col)), 0)",
    ).first()
    zero_based_df = cells_df.selectExpr(
        CELL_ID_COLUMN,
        f"bigint(grid_row) - ({min_row}) AS grid_row",
        f"bigint(grid_col) - ({min_col}) AS grid_col",
    )
    # Two cells share a 2^k x 2^k block if and only if their positions differ only in the lowest k bits.
    edges_df = _adjacent_cell_pairs(zero_based_df, POSITION_COLUMNS).selectExpr(
        f"a.{CELL_ID_COLUMN} AS area_a",
        f"b.{CELL_ID_COLUMN} AS area_b",
        "a.grid_row",
        "a.grid_col",
        "(a.grid_row ^ b.grid_row) | (a.grid_col ^ b.grid_col) AS differing_bits",
    )
    areas_df = cells_df.withColumn("area_id", F.col(CELL_ID_COLUMN))
    stop_bits = max(span.bit_length(), _FIRST_BLOCK_BITS) + _BLOCK_GROWTH_BITS
    for bits in range(_FIRST_BLOCK_BITS, stop_bits, _BLOCK_GROWTH_BITS):
        edges_df = checkpoint(edges_df)
        in_same_block = F.shiftright("differing_bits", bits) == 0
        root_lookup = Lookup(
            _merge_within_blocks(edges_df.where(in_same_block), bits), ["_area"]
        )
        edges_df = _relabel(
            _relabel(edges_df.where(~in_same_block), "area_a", root_lookup),
            "area_b",
            root_lookup,
        )
        areas_df = _relabel(areas_df, "area_id", root_lookup)
    areas_df = checkpoint(areas_df)
    return Lookup(
        areas_df.groupBy("area_id").agg(F.count("*").alias("area_cells")), ["area_id"]
    ).join(areas_df)


def _explode_neighbourhood(cells_df: DataFrame, radius: int) -> DataFrame:
    """Replicate each row to every position within `radius` grid rows and columns of its own."""
    for name in POSITION_COLUMNS:
        positions_sql = (
            f"explode(sequence(bigint({name}) - {radius}, bigint({name}) + {radius}))"
        )
        cells_df = cells_df.withColumn(name, F.expr(positions_sql))
    return cells_df


def _adjacent_cell_pairs(
    cells_df: DataFrame, payload_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each pair of adjacent cells (including diagonals) once, as the structs `a` and `b`."""
    a, b = (
        cells_df.select(
            *columns(by),
            *POSITION_COLUMNS,
            F.struct(CELL_ID_COLUMN, *payload_cols).alias(side),
        )
        for side in "ab"
    )
    return (
        _explode_neighbourhood(a, 1)
        .join(b, [*by, *POSITION_COLUMNS])
        .where(f"a.{CELL_ID_COLUMN} < b.{CELL_ID_COLUMN}")
    )


def _merge_within_blocks(edges_df: DataFrame, bits: int) -> DataFrame:
    """Return (_area, _merged), mapping each non-root area to the lowest area id connected to it within its block."""

    def union_find(block_pdf: pd.DataFrame) -> pd.DataFrame:
        parents = {}

        def find_root(area: int) -> int:
            while area in parents:
                grandparent = parents.get(parents[area], parents[area])
                parents[area], area = grandparent, grandparent
            return area

        for area_a, area_b in zip(
            block_pdf["area_a"].tolist(), block_pdf["area_b"].tolist(), strict=True
        ):
            min_root, max_root = sorted((find_root(area_a), find_root(area_b)))
            if min_root != max_root:
                parents[max_root] = min_root
        return pd.DataFrame(
            [(area, find_root(area)) for area in parents], columns=["_area", "_merged"]
        )

    block_edges_df = edges_df.withColumns(
        {name: F.shiftright(name, bits) for name in POSITION_COLUMNS}
    )
    deduped_df = (
        block_edges_df.select(*POSITION_COLUMNS, "area_a", "area_b")
        .repartition(*POSITION_COLUMNS)
        .distinct()
    )
    return deduped_df.groupBy(POSITION_COLUMNS).applyInPandas(
        union_find, "_area bigint, _merged bigint"
    )


def _relabel(df: DataFrame, area_col: str, root_lookup: Lookup) -> DataFrame:
    joined_df = root_lookup.join(df.withColumn("_area", column(area_col)))
    return joined_df.withColumn(area_col, F.coalesce("_merged", "_area")).drop(
        "_area", "_merged"
    )
