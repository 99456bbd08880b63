"""Tests for per-group running totals on skewed data, where a third of the rows share one key."""

from itertools import accumulate

from pyspark.sql import functions as F

from rentframe.llm.groups import with_preceding_total
from rentframe.operators.ordering import GROUP_ROWS_SETTING
from tests.support import session_settings

ROWS, HOT = 9000, -1


def test_hot_key_is_split_across_tasks_and_most_other_totals_are_unchanged(spark):
    df = spark.range(ROWS).selectExpr(
        "id", "0 AS queue", f"IF(id % 3 = 0, {HOT}, id) AS key", "id % 5 + 1 AS size"
    )

    def compute_totals(rows_per_task):
        settings = {
            GROUP_ROWS_SETTING: str(rows_per_task),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
        with session_settings(spark, settings):
            totals = with_preceding_total(
                df, "queue", F.col("size"), ["key"], spread_by="id"
            )
            return (
                totals.withColumn("task", F.spark_partition_id())
                .toPandas()
                .set_index("id")
                .sort_index()
            )

    unsplit = compute_totals(ROWS)
    split = compute_totals(100)
    assert (
        unsplit.task.value_counts().max()
        > ROWS / 3
        > ROWS / 4
        > split.task.value_counts().max()
    )
    sorted_totals = split.sort_values("before")
    assert (
        list(sorted_totals.before)
        == list(accumulate(sorted_totals["size"], initial=0))[:-1]
    )
    assert (split.before == unsplit.before)[split.key != HOT].mean() > 0.95
