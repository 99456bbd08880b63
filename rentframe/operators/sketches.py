"""Approximate statistics from mergeable sketches. Each takes one scan and shuffles only sketches, not raw values."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentframe.functions.names import column, existing_columns, column_name_at, quoted
from rentframe.functions.numbers import number
from rentframe.operators.selection import nan_to_null

# Sketches are built this many times more accurate than requested, to allow for error introduced by merging.
_SAFETY_FACTOR = 4


def approx_quantiles(
    df: DataFrame,
    names: Sequence[str],
    levels_pct: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return approximate quantiles as (column_name, level_pct, n, bound).

    The rank of each `bound` is within `rank_error` * n of the target rank.
    """
    levels = [level / 100 for level in levels_pct]
    sketches = {
        name: [
            F.count(number(name)).alias("n"),
            _quantiles(number(name), levels, rank_error).alias("bounds"),
        ]
        for name in existing_columns(df, names, "approx_quantiles")
    }
    return (
        _aggregate_per_column(df, sketches)
        .select(
            "column_name",
            "n",
            F.posexplode(F.lit(list(levels_pct))).alias("index", "level_pct"),
            "bounds",
        )
        .selectExpr("column_name", "level_pct", "n", "get(bounds, index) AS bound")
    )


def approx_distinct_counts(df: DataFrame, precision_bits: int = 15) -> DataFrame:
    """Return (column_name, n, approx_distinct) for every column, and for full rows under the name `*`.

    The HyperLogLog standard error is 1.04 / sqrt(2 ^ precision_bits), or 0.6% by default.
    """
    names = [quoted(name) for name in df.columns]
    # xxhash64 skips nulls, so the row hash also includes a null indicator for each column.
    row_hash = f"xxhash64({', '.join(f'{name}, isnull({name})' for name in names)})"
    hashes = ", ".join(
        [*(f"IF(isnull({name}), NULL, xxhash64({name}))" for name in names), row_hash]
    )
    labels = [*df.columns, "*"]
    column_indices_df = df.sparkSession.range(
        0, len(labels), numPartitions=1
    ).selectExpr("int(id) AS index")
    return (
        nan_to_null(df)
        .selectExpr(f"posexplode(array({hashes})) AS (index, hash)")
        .where("hash IS NOT NULL")
        .unionByName(column_indices_df, allowMissingColumns=True)
        .groupBy("index")
        .agg(
            F.count("hash").alias("n"),
            F.hll_sketch_agg("hash", precision_bits).alias("sketch"),
        )
        .withColumn("column_name", column_name_at(labels, "index"))
        .select(
            "column_name", "n", F.hll_sketch_estimate("sketch").alias("approx_distinct")
        )
    )


def frequent_values(
    df: DataFrame, names: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Return each column's most frequent values, cast to string, as (column_name, value, approx_n).

    Every value that makes up at least `share` of a column's non-null rows is reported, and none below half that
    share. Counts are off by at most a quarter of that share.
    """
    min_reported_share = 0.75 * share
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(4 * _SAFETY_FACTOR / share)
    sketches = {
        name: [
            F.count(column(name)).alias("n"),
            F.expr(
                f"approx_top_k(string({quoted(name)}), {top_k + 1}, {max_items_tracked}) AS top"
            ),
        ]
        for name in existing_columns(df, names, "frequent_values")
    }
    return (
        _aggregate_per_column(df, sketches)
        .select("column_name", "n", F.inline("top").alias("value", "approx_n"))
        .where(
            F.col("value").isNotNull()
            & (F.col("approx_n") >= F.col("n") * min_reported_share)
        )
        .drop("n")
    )


def approx_quartile_rollup(
    df: DataFrame,
    value_column: str,
    area_levels: Mapping[str, Column],
    rank_error: float = 0.01,
) -> DataFrame:
    """Return approximate quartiles as (area_level, area, n, q1, median, q3) for each area and level, in one scan.

    A row with a null area is excluded from that level only.
    """
    areas = F.array(*[area.cast("string") for area in area_levels.values()])
    return (
        df.select(
            number(value_column).alias("value"),
            F.posexplode(areas).alias("level", "area"),
        )
        .where("area IS NOT NULL AND value IS NOT NULL")
        .groupBy("level", "area")
        .agg(
            F.count("*").alias("n"),
            _quantiles(F.col("value"), [0.25, 0.5, 0.75], rank_error).alias("at"),
        )
        .withColumn("area_level", column_name_at(area_levels, "level"))
        .selectExpr(
            "area_level", "area", "n", "at[0] AS q1", "at[1] AS median", "at[2] AS q3"
        )
    )


def _quantiles(value: Column, levels: Sequence[float], rank_error: float) -> Column:
    return F.percentile_approx(
        value, list(levels), math.ceil(_SAFETY_FACTOR / rank_error)
    )


def _aggregate_per_column(
    df: DataFrame, aggregates: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Compute the aggregates for all columns in one pass and return one row per column."""
    if not aggregates:
        raise ValueError("None of the requested columns exists")
    structs = [
        F.struct(F.lit(name).alias("column_name"), *agg_cols)
        for name, agg_cols in aggregates.items()
    ]
    return df.agg(F.array(*structs).alias("rows")).select(F.inline("rows"))
