"""Window function equivalents for groups too large for one task, using only built-in Spark functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rentframe.operators.joins import Lookup, shuffle_partitions
from rentframe.operators.ordering import group_rows_per_task
from rentframe.sources.workspace import checkpoint

_SLICES_PER_TASK = 4


def dedup_priority(row_id_col: str) -> Column:
    """Return a sort key whose minimum identifies the row to keep: the smallest `doc_id`, with nulls last.

    `row_id_col` must be unique and breaks ties between rows with the same `doc_id`.
    """
    return F.struct(
        F.isnull("doc_id").alias("no_id"),
        F.col("doc_id"),
        F.col(row_id_col).alias("row"),
    )


def with_preceding_total(
    df: DataFrame,
    group_col: str,
    weight: Column,
    order: Sequence[str],
    spread_by: str,
    seed: int = 0,
) -> DataFrame:
    """Add `before`, the sum of `weight` over the preceding rows in each group. `group_col` must not contain nulls.

    Rows are sorted by a seeded hash of the `order` columns, giving each group a reproducible random order. The
    hash's leading bits split a group into even slices; tasks sum within a slice, and only slice totals are combined.
    Ties in `order` can skew a slice. A skewed slice is salted by the `spread_by` column, which must be unique; this
    changes the order only within that slice. `df` should be materialized because it is read more than once.
    """
    slice_bits = (_SLICES_PER_TASK * shuffle_partitions(df.sparkSession)).bit_length()
    sort_hash = F.xxhash64(F.lit(seed), *order)
    partition_cols = [group_col, "_slice", "_part"]
    sliced = df.withColumns(
        {"_slice": F.shiftright(sort_hash, 64 - slice_bits), "_part": F.lit(0)}
    )
    totals = checkpoint(
        sliced.groupBy(partition_cols).agg(
            F.sum(weight).alias("_total"), F.count("*").alias("_rows")
        )
    )
    if not (
        skewed_slices := _find_skewed_slices(totals, group_col, slices=1 << slice_bits)
    ).isEmpty():
        salt = F.zeroifnull(F.pmod(F.xxhash64(spread_by), F.col("_parts")))
        sliced = (
            Lookup(skewed_slices, [group_col, "_slice"])
            .join(sliced)
            .withColumn("_part", salt)
            .drop("_parts")
        )
        totals = sliced.groupBy(partition_cols).agg(F.sum(weight).alias("_total"))

    def sum_preceding(values: Column, window: WindowSpec) -> Column:
        return F.zeroifnull(
            F.sum(values).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    partition_offset = sum_preceding(
        F.col("_total"), Window.partitionBy(group_col).orderBy("_slice", "_part")
    )
    # Without the hint, Spark may move the rows to the offsets' partitions, leaving one task per group.
    offsets = totals.select(*partition_cols, partition_offset.alias("_offset")).hint(
        "shuffle_hash"
    )
    return (
        sliced.join(offsets, partition_cols)
        .withColumn(
            "before",
            F.col("_offset")
            + sum_preceding(
                weight, Window.partitionBy(partition_cols).orderBy(sort_hash, *order)
            ),
        )
        .drop("_slice", "_part", "_offset")
    )


def with_group_min(
    df: DataFrame, key_col: str, value_col: str, spread_by: str, min_rows: int = 1
) -> DataFrame:
    """Add `least`, the minimum of `value_col` per key, and drop keys with fewer than `min_rows` rows.

    Keys are salted by the `spread_by` column, which must be unique within a key. Rows are aggregated and joined
    on key and salt, so the per-key window processes only one row per salt.
    """
    salted = df.withColumn(
        "_salt",
        F.pmod(F.xxhash64(spread_by), F.lit(shuffle_partitions(df.sparkSession))),
    )
    key_window = Window.partitionBy(key_col)
    group_mins = (
        salted.groupBy(key_col, "_salt")
        .agg(F.min(value_col).alias("least"), F.count("*").alias("_rows"))
        .withColumns(
            {
                "least": F.min("least").over(key_window),
                "_rows": F.sum("_rows").over(key_window),
            }
        )
        .where(F.col("_rows") >= min_rows)
    )
    return salted.join(group_mins, [key_col, "_salt"]).drop("_salt", "_rows")


def _find_skewed_slices(totals: DataFrame, group_col: str, slices: int) -> DataFrame:
    """Return slices above both the per-task row limit and twice their group's mean, with the `_parts` each needs."""
    mean_slice_rows = F.sum("_rows").over(Window.partitionBy(group_col)) / slices
    capacity = F.greatest(
        2 * mean_slice_rows, F.lit(max(group_rows_per_task(totals.sparkSession), 1))
    )
    return totals.select(
        group_col, "_slice", F.ceil(F.col("_rows") / capacity).alias("_parts")
    ).where("_parts > 1")
