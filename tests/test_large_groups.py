"""Tests that quantiles, row numbers and lookup joins are exact above and below their size thresholds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentframe.operators.joins import Lookup, join_as_of
from rentframe.operators.ordering import with_position, with_running_total
from rentframe.operators.quantiles import GroupedValues
from rentframe.sources.tables import create_small_table
from tests.support import (
    NAN,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    measure_rows_read_per_task,
    session_settings,
    values,
)

QUANTILE_LEVELS = {
    "p0": 0.0,
    "p1": 0.01,
    "third": 1 / 3,
    "p50": 0.5,
    "p99": 0.99,
    "p100": 1.0,
}
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = values(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(3)
    return {
        "long tail": rng.lognormal(10, 3, 4_000),
        "narrow": -47.1 + rng.normal(0, 1e-6, 900),
        "ties": rng.integers(-2, 3, 700).astype(float),
        "every magnitude": rng.choice([-1, 1], 900) * 10 ** rng.uniform(-320, 150, 900),
        "bucket borders": np.nextafter(
            np.repeat(512.5 + np.arange(100), 2), np.tile([0, 999], 100)
        ),
        "constant": np.full(50, 0.1),
        "single": np.array([5.0]),
        None: np.array([1.0, 2.0]),
    }


def test_quantiles_and_moments_match_numpy(spark, either_size, groups):
    rows = [
        (key, value)
        for key, sample in groups.items()
        for value in [*sample.tolist(), None, NAN]
    ]
    grouped = GroupedValues.of(
        create_small_table(spark, rows, "key string, x double"), ["key"], F.col("x")
    )
    expected = [
        (key, len(x), *np.quantile(x, list(QUANTILE_LEVELS.values())).tolist())
        for key, x in groups.items()
    ]
    assert_same_rows(
        collect_sorted_rows(grouped.quantiles(QUANTILE_LEVELS)), expected, 1e-13
    )
    moments = [
        (key, x.mean(), x.std(ddof=1) if len(x) > 1 else None)
        for key, x in groups.items()
    ]
    assert_same_rows(
        collect_sorted_rows(grouped.moments().select("key", "mean", "std")),
        moments,
        1e-12,
    )


def test_weights_are_treated_as_row_frequencies(spark, either_size):
    rows = [("k", 1, 3_000_000_000), ("k", 4, 3_000_000_000)]
    df = create_small_table(spark, rows, "key string, value double, weight bigint")
    assert collect_sorted_rows(GroupedValues(df, ["key"]).medians()) == [
        ("k", 6_000_000_000, 2.5)
    ]


def test_quantile_buckets_are_distributed_across_tasks(spark):
    groups = GroupedValues.of(
        spark.range(0, 200_000, numPartitions=8), ["id"], F.col("id") / 7
    )
    with session_settings(spark, NO_COALESCE_SETTINGS):
        rows_read = measure_rows_read_per_task(spark, lambda: groups.medians().count())
    assert sum(rows_read) > 400_000 and max(rows_read) < 50_000


def test_positions_are_consecutive_within_each_group(spark, either_size):
    df = spark.range(3_000).select("id", F.expr("nullif(id % 3, 0) AS key"))
    ranked = with_position(df, ["key"], [F.desc("id")])
    assert (
        all(row.position == 1_000 - row.id // 3 for row in ranked.collect())
        and ranked.count() == 3_000
    )


def test_running_total_splits_large_group_across_partitions(spark, as_if_large):
    df = spark.range(40_000).select("id", F.expr("id DIV 40000 AS key"))
    with session_settings(spark, NO_COALESCE_SETTINGS):
        totals_df = with_running_total(df, ["key"], [F.col("id")], F.lit(1))
        assert (
            get_max_partition_fraction(totals_df.where("running_total = id + 1")) < 0.3
        )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(spark, either_size, how):
    df = spark.range(600).select(
        "id", F.expr("int(IF(id % 3 = 0, 7, nullif(id % 50, 1))) AS key")
    )
    lookup_df = create_small_table(
        spark,
        [(7, "a"), (7, "b"), (8, "c"), (None, "d"), (99, "e")],
        "key bigint, label string",
    )
    joined = Lookup(lookup_df, ["key"]).join(df, how)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        df.join(lookup_df, "key", how).select(joined.columns)
    )


def test_small_lookup_is_broadcast_without_shuffle(spark):
    joined = Lookup(spark.range(10), ["id"]).join(spark.range(1_000))
    assert "BroadcastHashJoin" in get_physical_plan(
        joined
    ) and "hashpartitioning" not in get_physical_plan(joined)


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_large_lookup_distributes_hot_key_across_partitions(
    spark, as_if_large, hot_key
):
    skewed_df = spark.range(0, 40_000, numPartitions=32).select(
        F.expr(f"IF(id % 5 > 0, {hot_key}, id) AS key")
    )
    with session_settings(spark, NO_COALESCE_SETTINGS):
        joined = Lookup(
            spark.range(1_000).selectExpr("id AS key", "-id AS label"), ["key"]
        ).join(skewed_df)
        assert "Broadcast" not in get_physical_plan(joined)
        assert get_max_partition_fraction(joined) < 0.4


def test_as_of_join_matches_latest_record_at_or_before_timestamp(spark):
    left_df = create_small_table(
        spark,
        [("a", 1), ("a", 2), ("a", 9), ("a", None), ("b", 9), (None, 9)],
        "k string, t int",
    )
    right_df = create_small_table(
        spark,
        [("a", 2, 1), ("a", 2, 2), ("a", 5, 0), (None, 1, 3)],
        "k string, since int, id int",
    )
    joined = join_as_of(left_df, right_df, ["k"], "t", ["since", "id"]).drop("since")
    assert (
        collect_sorted_rows(joined.where("id IS NOT NULL"))
        == [("a", 2, 2), ("a", 9, 0)]
        and joined.count() == 6
    )
