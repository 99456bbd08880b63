"""Running totals and row numbers within groups of any size.

A window function sorts each group in a single task, so it is used directly only when every group is known to be
small. Otherwise the rows are range-partitioned, which spreads a large group across many tasks. A row's running
total is then the running total within its partition plus the group's totals from the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from rentframe.functions.names import columns
from rentframe.operators.joins import shuffle_partitions
from rentframe.sources.workspace import checkpoint

GROUP_ROWS_SETTING = "spark.rentframe.groupRowsPerTask"
DEFAULT_GROUP_ROWS = 500_000

_SLICES_PER_TASK = 4


def group_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task should sort."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    weight: Column,
    known_small: bool = False,
) -> DataFrame:
    """Add `running_total`, the cumulative sum of `weight` within each group, including the current row.

    The input is checkpointed and checked for oversized groups. Set `known_small` to skip both steps when no
    group can exceed `group_rows_per_task`.
    """
    if not known_small:
        df = checkpoint(df)
        group_sizes = df.groupBy(columns(keys)).agg(F.count("*").alias("_size"))
        if not group_sizes.where(
            F.col("_size") > group_rows_per_task(df.sparkSession)
        ).isEmpty():
            return _running_total_in_slices(df, keys, order, weight)
    return df.withColumn(
        "running_total",
        _cumulative_sum(weight, Window.partitionBy(columns(keys)).orderBy(*order)),
    )


def with_position(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Add `position`, the 1-based row number within each group. `order` must not produce ties."""
    return with_running_total(df, keys, order, F.lit(1)).withColumnRenamed(
        "running_total", "position"
    )


def _running_total_in_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], weight: Column
) -> DataFrame:
    num_slices = _SLICES_PER_TASK * shuffle_partitions(df.sparkSession)
    slice_keys = ["_group", "_slice"]
    # Range boundaries are sampled, so checkpoint to ensure both sides of the join see the same partitions.
    partitioned = df.repartitionByRange(num_slices, *columns(keys), *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    rows = checkpoint(partitioned).withColumn("_group", F.struct(*columns(keys)))
    slice_totals = rows.groupBy(slice_keys).agg(F.sum(weight).alias("_sum"))
    offset = _cumulative_sum(
        F.col("_sum"), Window.partitionBy("_group").orderBy("_slice")
    ) - F.col("_sum")
    return (
        rows.repartition(num_slices, *slice_keys)
        .join(slice_totals.select(*slice_keys, offset.alias("_earlier")), slice_keys)
        .withColumn(
            "running_total",
            F.col("_earlier")
            + _cumulative_sum(weight, Window.partitionBy(slice_keys).orderBy(*order)),
        )
        .drop(*slice_keys, "_earlier")
    )


def _cumulative_sum(weight: Column, window: WindowSpec) -> Column:
    return F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
