"""Test column selection, row filtering, sampling and deduplication."""

import pytest

from rentframe.operators import selection
from rentframe.operators.repeats import (
    deduplicate,
    duplicate_count,
    fingerprint,
    latest_per_key,
)
from rentframe.operators.sampling import sample_rows
from rentframe.queries.selection import drop_null_rows
from rentframe.sources.tables import create_small_table
from tests.support import (
    NAN,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
    values,
)


def test_column_selection_keeps_requested_order_and_is_case_sensitive(spark, caplog):
    df = create_small_table(spark, [], "a int, b int")
    assert selection.select_existing(df, ["b", "A", "a", "b"]).columns == ["b", "a"]
    assert selection.drop_columns(df, ["A", "b"]).columns == ["a"]
    assert "absent columns: A" in caplog.text


def test_select_numeric_excludes_boolean_and_string_columns(spark):
    df = create_small_table(spark, [], "a int, b boolean, c string, d double")
    assert selection.select_numeric(df).columns == ["a", "d"]


def test_row_filter_raises_on_missing_columns(spark):
    with pytest.raises(ValueError, match="Missing columns: b"):
        selection.drop_null_rows(spark.range(1), ["b"])


def test_flag_filter_drops_false_and_null(spark):
    df = create_small_table(
        spark, [(1, True), (2, False), (3, None)], "id int, flag boolean"
    )
    assert values(selection.filter_flag(df, "flag"), "id") == [1]


def test_drop_null_rows_uses_predicate_pushdown_and_column_pruning(spark, small_data):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(drop_null_rows(spark, small_data))
    assert "PushedFilters: [IsNotNull(" in plan and "stotalm2" not in plan


def test_sample_has_exact_size_regardless_of_partitioning(spark, either_size):
    single_partition, multi_partition = (
        sample_rows(spark.range(500).repartition(n), ["id"], 20) for n in (1, 7)
    )
    assert len(set(values(single_partition, "id"))) == 20 and collect_sorted_rows(
        single_partition
    ) == collect_sorted_rows(multi_partition)
    assert collect_sorted_rows(single_partition) != collect_sorted_rows(
        sample_rows(spark.range(500), ["id"], 20, seed=1)
    )


def test_sample_has_exact_size_with_duplicate_keys(spark, as_if_large):
    assert (
        sample_rows(spark.range(50_000).selectExpr("1 AS key"), ["key"], 3).count() == 3
    )


@pytest.mark.parametrize("size", [None, 0, 99])
def test_sample_returns_all_rows_when_size_is_unset_or_out_of_range(spark, size):
    assert sample_rows(spark.range(5), ["id"], size).count() == 5


def test_deduplication_treats_nan_as_null_and_compares_strings_exactly(spark):
    rows = [
        (5, None, NAN),
        (2, None, None),
        (3, "", None),
        (4, "a", 0.0),
        (1, "a", -0.0),
        (6, "A", 0.0),
    ]
    df = create_small_table(spark, rows, "id bigint, text string, x double")
    assert sorted(values(deduplicate(df, "id"), "id")) == [1, 2, 3, 6]
    assert collect_sorted_rows(duplicate_count(df.drop("id"))) == [(6, 4, 2)]
    assert df.select(fingerprint(df, ["text", "x"])).distinct().count() == 4


def test_fingerprint_preserves_field_boundaries(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a", "null"),
        ('a","b', "c"),
        ("a", 'b","c'),
    ]
    df = create_small_table(spark, rows, "x string, y string")
    assert df.select(fingerprint(df, df.columns)).distinct().count() == len(rows)


def test_latest_per_key_preserves_nulls(spark):
    df = create_small_table(
        spark,
        [(1, 1, 9, "old"), (1, 2, 1, "tied"), (1, 2, 2, None)],
        "key int, t int, id int, x string",
    )
    assert collect_sorted_rows(latest_per_key(df, ["key"], ["t", "id"])) == [
        (1, 2, 2, None)
    ]
