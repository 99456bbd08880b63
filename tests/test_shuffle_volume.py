"""Test that jobs on a large table shuffle far less data than the table holds. The ads are synthetic."""

import pytest
from rentframe.operators.joins import BROADCAST_BYTES_SETTING
from rentframe.operators.ordering import GROUP_ROWS_SETTING
from rentframe.operators.repeats import (
    DUPLICATE_COUNT,
    deduplicate_with_counts,
    deduplicate,
)
from rentframe.plans.cleaning import merge_ads
from rentframe.plans.rental import PRICE, SURFACE
from rentframe.queries.catalog import all_queries
from rentframe.sources.schemas import EXPORT, EXPORT_LINES
from rentframe.sources.tables import read_table, create_small_table
from tests.support import (
    NAN,
    measure_shuffle_bytes,
    collect_sorted_rows,
    force_evaluation,
    session_settings,
)

NUM_ADS = 10_000
NOTE_BYTES = 512


@pytest.fixture(scope="module")
def wide_data(spark, tmp_path_factory):
    """Write ads with a long text column, where one ad in twenty duplicates the previous one."""
    return write_wide_ads(
        spark, tmp_path_factory.mktemp("wide"), "(id - int(id % 20 = 1))"
    )


@pytest.fixture(scope="module")
def relisted_data(spark, tmp_path_factory):
    """Write ads with a long text column, where every ad is duplicated in a second file."""
    return write_wide_ads(
        spark, tmp_path_factory.mktemp("relisted"), f"(id % {NUM_ADS // 2})"
    )


def write_wide_ads(spark, data_dir, key_expr):
    note_expr = " || ".join(
        f"sha2(concat({key_expr}, '/{chunk}'), 512)"
        for chunk in range(NOTE_BYTES // 128)
    )
    column_exprs = {
        "sitioorigen": note_expr,
        SURFACE: f"30 + {key_expr} % 7",
        PRICE: f"900 * (30 + {key_expr} % 7)",
    }
    fields = [
        f"CAST({column_exprs.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}"
        for f in EXPORT
    ]
    ads = spark.range(0, NUM_ADS, numPartitions=2).selectExpr("id", *fields)
    ads.withColumnRenamed("id", "row_id").write.parquet(f"{data_dir}/listings.parquet")
    ads.where("id < 9").drop(PRICE).write.parquet(
        f"{data_dir}/holdout_listings.parquet"
    )
    create_small_table(
        spark, [(1, "a.csv", "," * 44 + "9000")], EXPORT_LINES
    ).write.parquet(f"{data_dir}/export_lines.parquet")
    return str(data_dir)


def measure_shuffle_bytes_per_ad(spark, data_dir, query_name):
    with session_settings(spark, {GROUP_ROWS_SETTING: str(NUM_ADS // 2)}):
        return (
            measure_shuffle_bytes(
                spark,
                lambda: force_evaluation(all_queries()[query_name](spark, data_dir)),
            )
            / NUM_ADS
        )


@pytest.mark.parametrize("id_column", ["id", None])
def test_duplicate_counts_match_for_small_and_large_tables(spark, id_column):
    rows = [
        (5, None, "a", NAN),
        (2, None, "a", None),
        (3, "a", None, None),
        (4, "b", "", 0.0),
        (1, "b", "", -0.0),
    ]
    rows += [
        (6, "c", "", -0.0),
        (6, "d", "", 1.0),
        (None, "e", "", 1.0),
        (None, "e", "", 1.0),
        (None, "f", "", NAN),
    ]
    df = create_small_table(spark, rows, "id bigint, a string, b string, x double")
    expected = deduplicate_with_counts(df, id_column)
    with session_settings(spark, {GROUP_ROWS_SETTING: "0"}):
        actual = deduplicate_with_counts(df, id_column)
    assert actual.dtypes == expected.dtypes and repr(
        collect_sorted_rows(actual)
    ) == repr(collect_sorted_rows(expected))


def test_merging_export_too_large_to_broadcast_does_not_shuffle_target_table(
    spark, wide_data, tmp_path
):
    ads = read_table(spark, wide_data, "listings")
    table_path = f"{tmp_path}/table"
    merge_ads(ads.where("row_id >= 180"), "row_id", "old", table_path)
    with session_settings(
        spark, {BROADCAST_BYTES_SETTING: "10000", GROUP_ROWS_SETTING: "0"}
    ):
        assert (
            measure_shuffle_bytes(
                spark,
                lambda: merge_ads(
                    ads.where("row_id < 200"), "row_id", "new", table_path
                ),
            )
            < 16 * NUM_ADS
        )
    assert collect_sorted_rows(
        spark.read.parquet(table_path).groupBy("source").count()
    ) == [("new", 171), ("old", 9_329)]


def test_refresh_avoids_shuffling_most_rows(spark, wide_data):
    assert (
        measure_shuffle_bytes_per_ad(spark, wide_data, "refresh_price_model")
        < NOTE_BYTES / 3
    )


def test_duplicates_are_counted_without_shuffling_full_rows(spark, relisted_data):
    assert (
        measure_shuffle_bytes_per_ad(spark, relisted_data, "clean_listings")
        < NOTE_BYTES / 4
    )


EDGE_IDS = [2**63 - 1, 4096, 4095, 64, 63, 1, 0, -1, -64, -65, -4097, -(2**63)]


@pytest.mark.parametrize(
    "ids", [EDGE_IDS, [*EDGE_IDS[:-1], 4095], [*EDGE_IDS[:-1], None]]
)
def test_large_table_deduplication_keeps_same_rows_for_edge_case_ids(spark, ids):
    rows = [
        (None, "a", NAN),
        (None, "a", None),
        ("b", "", 0.0),
        ("b", "", -0.0),
        ("a", None, None),
        ("b", None, 0.0),
    ]
    rows += [
        ("a|,b", "c", 1.0),
        ("a", "b|,c", 1.0),
        ("|0", None, 1.0),
        (None, "|0", 1.0),
    ]
    rows += [(None, "a", NAN), ("", "", 1.0)]
    rows_with_ids = [(*row, row_id) for row, row_id in zip(rows, ids, strict=True)]
    df = create_small_table(
        spark, rows_with_ids, "a string, `b.c` string, x double, id bigint"
    )
    baseline = deduplicate_with_counts(df, "id")
    with session_settings(spark, {GROUP_ROWS_SETTING: "0"}):
        pairs = [
            (deduplicate_with_counts(df, "id"), baseline),
            (deduplicate(df, "id"), baseline.drop(DUPLICATE_COUNT)),
        ]
    assert baseline.count() == 9
    for actual, expected in pairs:
        assert actual.dtypes == expected.dtypes and repr(
            collect_sorted_rows(actual)
        ) == repr(collect_sorted_rows(expected))


@pytest.mark.parametrize(
    "value",
    ["IF(id = 0, array('a, b'), array('a', 'b'))", "string(IF(id = 0, X'E1', X'E9'))"],
)
def test_distinct_values_with_same_string_representation_are_not_duplicates(
    spark, value
):
    # The invalid UTF-8 is synthetic test data.
    with session_settings(spark, {GROUP_ROWS_SETTING: "0"}):
        deduplicated_df = deduplicate(
            spark.range(3).selectExpr("id", f"{value} AS value"), "id"
        )
    assert collect_sorted_rows(deduplicated_df.select("id")) == [(0,), (1,)]


def test_refresh_avoids_shuffling_full_rows_when_all_are_duplicated(
    spark, relisted_data
):
    assert (
        measure_shuffle_bytes_per_ad(spark, relisted_data, "refresh_price_model")
        < NOTE_BYTES / 4
    )


def test_merging_export_with_many_existing_ads_avoids_full_shuffle(
    spark, wide_data, tmp_path
):
    ads = read_table(spark, wide_data, "listings")
    table_path = f"{tmp_path}/table"
    merge_ads(ads.where(f"row_id < {NUM_ADS // 2}"), "row_id", "old", table_path)
    with session_settings(
        spark, {BROADCAST_BYTES_SETTING: "10000", GROUP_ROWS_SETTING: "0"}
    ):
        assert (
            measure_shuffle_bytes(
                spark, lambda: merge_ads(ads, "row_id", "new", table_path)
            )
            < NUM_ADS * NOTE_BYTES / 3
        )
    expected = [
        (row_id, "old" if row_id < NUM_ADS // 2 else "new")
        for row_id in range(NUM_ADS)
        if row_id % 20 != 1
    ]
    assert (
        collect_sorted_rows(
            spark.read.parquet(table_path).select("source_id", "source")
        )
        == expected
    )


def test_export_cleaning_avoids_shuffling_full_rows_when_all_are_duplicated(
    spark, relisted_data, tmp_path
):
    fields = ", ".join(f"ifnull(string({name}), '')" for name in EXPORT.names)
    lines = read_table(spark, relisted_data, "listings").selectExpr(
        "row_id", "'a.csv'", f"concat_ws(',', {fields})"
    )
    lines.toDF(*EXPORT_LINES.names).write.parquet(f"{tmp_path}/export_lines.parquet")
    assert (
        measure_shuffle_bytes_per_ad(spark, str(tmp_path), "clean_export_to_csv")
        < NOTE_BYTES / 4
    )
