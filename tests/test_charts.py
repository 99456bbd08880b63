"""Tests for profiling and chart statistics, using inputs small enough to verify by hand."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentframe.operators import association, categories, distributions, impact, maps
from rentframe.operators.distributions import View
from rentframe.operators.profiling import Profile, describe, flag_profile
from rentframe.operators.quantiles import GroupedValues
from rentframe.operators.value_counts import value_counts
from rentframe.sources.tables import read_table, create_small_table
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    values,
)


def create_grouped_values(spark, *items):
    return GroupedValues.of_columns(
        create_small_table(spark, [[item] for item in items], "x double"),
        ["x", "absent"],
    )


def test_boolean_detection_requires_recognized_text_values(spark):
    rows = [("Sí", "yes", "1", None), ("x", " no", "0", None)]
    df = create_small_table(spark, rows, "a string, b string, c string, d string")
    detected = flag_profile(df, "abcd").select("column_name", "is_boolean_like")
    assert collect_sorted_rows(detected) == [
        ("a", True),
        ("b", False),
        ("c", False),
        ("d", False),
    ]


@pytest.mark.parametrize(
    ("answers", "is_low"),
    [(["si"] + ["no"] * 9, False), (["si"] + ["no"] * 10 + ["1"] * 50, True)],
)
def test_low_variance_requires_share_below_ten_percent(spark, answers, is_low):
    df = create_small_table(spark, [[answer] for answer in answers], "x string")
    assert values(Profile.of(df).categorical(), "is_low_variance") == [is_low]


def test_distinct_count_preserves_bigint_precision(spark):
    df = create_small_table(spark, [[2**60], [2**60 + 1]], "x bigint")
    assert values(Profile.of(df).summary(), "n_unique") == [2]


@pytest.mark.parametrize("names", [["x"], ["word"], ["x", "blank", "word"]])
def test_describe_matches_profile_describe(spark, names):
    rows = [
        (1.0, None, "b"),
        (1.0, None, "a"),
        (4.0, None, "b"),
        (float("nan"), None, None),
    ]
    df = create_small_table(spark, rows, "x double, blank int, word string").select(
        names
    )
    expected = {
        "x": (3, 2.0, 3**0.5, 1.0, 1.0, 1.0, 2.5, 4.0, None, None, None),
        "blank": (0, *[None] * 10),
        "word": (3, *[None] * 7, 2, "b", 2),
    }
    for summary_df in (describe(df), Profile.of(df).describe()):
        assert_same_rows(
            collect_sorted_rows(summary_df), [(name, *expected[name]) for name in names]
        )


def test_value_counts_and_correlation_scan_input_once(spark, small_data):
    ads = read_table(spark, small_data, "listings")
    assert get_physical_plan(value_counts(ads, ads.columns)).count("FileScan") == 1
    assert get_physical_plan(association.correlation_matrix(ads)).count("FileScan") == 1


def test_last_histogram_bin_includes_maximum(spark):
    bins = distributions.histogram(create_grouped_values(spark, 0, 1, 2, 3, 4), bins=2)
    assert collect_sorted_rows(bins) == [("x", 0, 0, 2, 2, 2), ("x", 1, 2, 4, 3, 2)]


def test_constant_values_produce_one_bin_and_no_density_curve(spark):
    sample = create_grouped_values(spark, 3, 3)
    assert collect_sorted_rows(distributions.histogram(sample)) == [
        ("x", 0, 2.5, 3.5, 2, 3)
    ]
    assert collect_sorted_rows(distributions.density_curve(sample)) == []


def test_automatic_bins_match_numpy(spark):
    sample = np.random.default_rng(2).normal(size=2_000)
    counts, edges = np.histogram(sample, "auto")
    bins = distributions.histogram(
        create_grouped_values(spark, *sample.tolist())
    ).orderBy("bin")
    assert values(bins, "n") == counts.tolist() and values(
        bins, "bin_lower"
    ) == pytest.approx(edges[:-1])


def test_density_uses_scotts_bandwidth(spark):
    curve = distributions.density_curve(
        create_grouped_values(spark, 0, 1, 2), points=3
    ).orderBy("point")
    assert values(curve, "x") == [0, 1, 2] and values(curve, "density")[
        0
    ] == pytest.approx(0.249343, abs=1e-6)


def test_whiskers_end_at_last_value_within_iqr_fences(spark):
    sample = create_grouped_values(spark, 1, 2, 3, 4, 100)
    assert collect_sorted_rows(distributions.box_stats(sample)) == [
        ("x", 5, 2, 3, 4, 1, 4, 1)
    ]
    assert collect_sorted_rows(distributions.box_outliers(sample)) == [("x", 100, 1)]


def test_upper_whisker_is_clamped_to_third_quartile(spark):
    box = distributions.box_stats(create_grouped_values(spark, 0, 0, 0, 100)).first()
    assert box.whisker_high == box.q3 == 25


def test_top_categories_groups_remainder_as_other(spark):
    df = create_small_table(spark, [[1]] + [[2]] * 2 + [[3]] * 10 + [[None]], "x int")
    expected = [
        ("x", 1, 3, None, 10, False),
        ("x", 2, 2, None, 2, False),
        ("x", 3, None, "Other", 1, True),
    ]
    assert collect_sorted_rows(categories.top_categories(df, ["x"], top=2)) == expected
    assert values(
        categories.top_categories(df, ["x"], top=3).orderBy("position"), "value_number"
    ) == [1, 2, 3]


def test_strings_sort_numerically_only_when_all_are_numeric(spark):
    rows = [("10", "10", True), ("10", "10", True), ("2", " 2", False)]
    df = create_small_table(spark, rows, "a string, b string, c boolean")
    order = categories.category_order(df, "abc").orderBy("column_name", "position")
    assert values(order, "value") == ["2", "10", "10", " 2", "false", "true"]


def test_correlation_uses_pairwise_complete_rows(spark):
    df = create_small_table(
        spark,
        [(1, 2, 1), (2, 1, 1), (3, 6, 1), (4, None, 1), (None, 9, 2)],
        "x int, y int, z int",
    )
    matrix = {
        (row.column_x, row.column_y): row
        for row in association.correlation_matrix(df).collect()
    }
    assert len(matrix) == 9 and matrix["x", "y"].n == 3
    assert (
        matrix["x", "y"].corr
        == matrix["y", "x"].corr
        == pytest.approx(0.755929, abs=1e-6)
    )
    assert matrix["x", "z"].corr is None and matrix["z", "z"].corr == 1


def test_constant_column_has_null_correlation_across_partitions(spark):
    df = spark.range(0, 100_003, numPartitions=7).withColumn("x", F.lit(-58.4978))
    assert values(
        association.correlation_matrix(df).where("column_x = 'x'"), "corr"
    ) == [None, None]


def test_correlation_matrix_is_empty_without_numeric_columns(spark):
    assert (
        collect_sorted_rows(
            association.correlation_matrix(
                create_small_table(spark, [["a"]], "x string")
            )
        )
        == []
    )


def test_flag_impact_is_relative_to_overall_median(spark):
    df = create_small_table(
        spark,
        [(True, False, 300), (False, None, 100), (None, None, 200)],
        "a boolean, b boolean, y int",
    )
    assert collect_sorted_rows(impact.flag_median_impact(df, "ab", "y")) == [
        ("a", 300, 200, 50, 1),
        ("b", None, 200, 0, 2),
    ]


def test_null_categories_contribute_only_to_overall_median(spark):
    df = create_small_table(
        spark, [("a", 100), ("b", 300), (None, 500), ("c", None)], "key string, y int"
    )
    impacts = impact.category_median_impact(df, ["key"], "y").select(
        "position", "value_text", "impact_pct"
    )
    assert_same_rows(
        collect_sorted_rows(impacts),
        [(1, "b", 0.0), (2, "a", -200 / 3), (3, "c", None)],
    )


def test_impact_is_null_when_overall_median_is_zero(spark):
    df = create_small_table(
        spark, [(True, 1), (False, 0), (False, 0)], "a boolean, y int"
    )
    assert values(impact.flag_median_impact(df, "a", "y"), "impact_pct") == [None]


def test_map_clip_bounds_include_rows_without_coordinates(spark):
    df = create_small_table(
        spark,
        [(1, 1, 0), (1, 1, 10), (None, 1, 20)],
        "x double, y double, price double",
    )
    points = maps.map_points(df, ("x", "y"), "price", View(clip=(0.25, 1.0)))
    assert collect_sorted_rows(maps.map_cells(points)) == [(1, 1, 2, 7.5)]
    assert maps.map_points(df, ("x", "y"), "price", View(), sample_size=1).count() == 1
    with pytest.raises(ValueError, match="Missing columns: z"):
        maps.map_points(df, ("x", "z"), "price", View())


def test_duplicate_map_points_are_sampled_independently(spark, either_size):
    df = spark.range(20_000).selectExpr("id % 10 AS x", "0 AS y", "1 AS price")
    sample = maps.map_points(df, ("x", "y"), "price", View(), sample_size=1_000)
    cell_counts = values(maps.map_cells(sample), "n")
    assert sum(cell_counts) == 1_000 and cell_counts == pytest.approx(
        [100] * 10, abs=35
    )


def test_density_overlay_is_scaled_to_histogram_counts(spark):
    sample = np.random.default_rng(0).normal(size=400)
    curve = (
        distributions.density_over_histogram(
            create_grouped_values(spark, *sample.tolist())
        )
        .orderBy("point")
        .toPandas()
    )
    bandwidth = sample.std(ddof=1) * 400**-0.2
    edges = np.histogram_bin_edges(sample, "auto")
    kernels = np.exp(
        -np.square((curve.x.to_numpy()[:, None] - sample) / bandwidth) / 2
    ) / np.sqrt(2 * np.pi)
    assert curve.height.to_numpy() == pytest.approx(
        kernels.sum(axis=1) / bandwidth * (edges[1] - edges[0])
    )
