"""Test that jobs share scans and match the results of running each step separately. The ads are synthetic."""

import pytest
from pyspark.sql import functions as F

from rentframe.models.linear import Design
from rentframe.operators.impact import category_median_impact
from rentframe.operators.ordering import GROUP_ROWS_SETTING
from rentframe.operators.profiling import describe
from rentframe.operators.tally import WEIGHT, Tally
from rentframe.plans.analysis import Analysis
from rentframe.plans.cleaning import merge_ads, merge_export
from rentframe.plans.features import build_training_features
from rentframe.plans.linear_pricing import LinearPriceModel, refresh_model
from rentframe.plans.rental import AGE, PRICE, ROW_ID, SURFACE, ZONE
from rentframe.queries.inputs import materialize_clean_table
from rentframe.sources.schemas import EXPORT, EXPORT_LINES
from rentframe.sources.tables import read_table, create_small_table
from rentframe.sources.workspace import staged
from tests.support import (
    NAN,
    assert_same_rows,
    collect_sorted_rows,
    measure_rows_scanned,
    session_settings,
)


@pytest.fixture(scope="module")
def clean_ads(spark, awkward_data):
    return materialize_clean_table(spark, awkward_data)


def test_report_shares_one_scan_across_single_column_charts(spark, clean_ads, tmp_path):
    ads = staged(clean_ads.withColumn(ROW_ID, F.expr("explode(sequence(1, 100))")))
    assert (
        measure_rows_scanned(spark, lambda: Analysis(ads).write_report(str(tmp_path)))
        < 16 * ads.count()
    )


@pytest.mark.parametrize("kept", ["true", "false"])
def test_charts_from_value_counts_match_baseline_on_edge_case_or_empty_input(
    clean_ads, kept
):
    edge_case_columns = {
        ROW_ID: F.expr("explode(array_repeat(7, int(pmod(row_id, 3)) + 1))"),
        PRICE: F.expr(f"IF(row_id % 7 = 0, double('nan'), {PRICE})"),
        SURFACE: F.lit(0.1),
        AGE: F.expr("double(NULL)"),
        ZONE: F.expr("IF(row_id % 2 = 0, '', NULL)"),
    }
    ads = staged(clean_ads.withColumns(edge_case_columns).drop("pileta").where(kept))
    baseline = Analysis(ads)
    preaggregated = Analysis(ads, tallied=True)
    for name in (
        "describe_clean",
        "feature_histograms",
        "density_curve",
        "top_categories",
        "geo_points",
    ):
        actual = getattr(preaggregated, name)()
        expected = getattr(baseline, name)()
        assert actual.dtypes == expected.dtypes
        assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def test_value_counts_preserve_values_of_any_type(spark, either_size):
    typed_exprs = [
        "9007199254740993 * (id % 2) AS big",
        "tinyint(id % 2) AS `a.b`",
        "float(id % 2 / 10) AS real",
    ]
    typed_exprs += [
        "CAST(id % 2 / 4 AS DECIMAL(3, 2)) AS exact",
        "id % 2 = 0 AS flag",
        "IF(id % 2 = 0, '', 'x') AS text",
    ]
    df = spark.range(5).selectExpr(*typed_exprs, "array(id % 2) AS list")
    value_counts = Tally(df, df.columns, levels=[0.5])
    for name in df.columns[:-1]:
        assert collect_sorted_rows(
            value_counts.rows([name]).select(f"`{name}`", WEIGHT)
        ) == collect_sorted_rows(df.groupBy(f"`{name}`").count())
    assert_same_rows(
        collect_sorted_rows(describe(df, value_counts)),
        collect_sorted_rows(describe(df)),
    )
    assert collect_sorted_rows(value_counts.numbers(["a.b"]).medians()) == [
        ("a.b", 5, 0.0)
    ]
    assert collect_sorted_rows(value_counts.numbers(["flag"]).medians()) == [
        ("flag", 5, 1.0)
    ]


def test_missing_targets_keep_their_category_without_affecting_medians(
    spark, either_size
):
    rows = [
        ("a", -2.0),
        ("a", None),
        ("a", NAN),
        ("a", 6.0),
        ("b", None),
        ("c", 0.0),
        ("c", None),
        ("c", 8.0),
    ]
    df = create_small_table(
        spark, [*rows, (None, 9.0), (None, None)], "key string, y double"
    )
    medians = category_median_impact(df, ["key"], "y").select(
        "value_text", "median_group", "median_overall"
    )
    assert collect_sorted_rows(medians) == [
        ("a", 2.0, 6.0),
        ("b", None, 6.0),
        ("c", 4.0, 6.0),
    ]


def test_refresh_scans_twice_to_train_and_once_to_evaluate_each_model(
    spark, clean_ads, tmp_path
):
    ads = staged(clean_ads.withColumnRenamed(ROW_ID, "source_id"))
    LinearPriceModel.fit(ads).save(spark, str(tmp_path))
    assert (
        measure_rows_scanned(spark, lambda: refresh_model(ads, str(tmp_path)))
        < 5 * ads.count()
    )


@pytest.mark.parametrize(
    "price",
    ["CASE row_id % 4 WHEN 0 THEN 9D WHEN 1 THEN -1 WHEN 2 THEN 'nan' END", "NULL"],
)
def test_fit_from_value_counts_matches_row_level_fit_on_edge_cases(
    spark, clean_ads, price
):
    edge_case_columns = {
        ROW_ID: F.expr("explode(array_repeat(7, int(pmod(row_id, 3)) + 1))"),
        PRICE: F.expr(f"double({price})"),
        SURFACE: F.expr(f"IF(row_id % 5 = 0, double('nan'), {SURFACE})"),
        AGE: F.lit(0.1),
        "banos": F.expr("int(NULL)"),
    }
    ads = staged(clean_ads.withColumns(edge_case_columns))
    fitted, (train_df, preprocessor) = LinearPriceModel.fit(
        ads
    ), build_training_features(ads)
    assert (
        fitted.preprocessor.bounds == preprocessor.bounds
        and fitted.model.n_rows == train_df.count()
    )
    assert_same_rows(
        collect_sorted_rows(fitted.preprocessor.parameters(spark)),
        collect_sorted_rows(preprocessor.parameters(spark)),
    )
    means = fitted.model.design.means
    assert_same_rows(
        list(means.items()),
        list(Design.fit(train_df, list(means), [], []).means.items()),
    )


def create_raw_export(spark, prices):
    """Build synthetic price-only export lines from (id, price) pairs. Non-numeric prices are meant to be rejected."""
    return create_small_table(
        spark,
        [
            (row_id, "a.csv", "," * (len(EXPORT) - 1) + price)
            for row_id, price in prices
        ],
        EXPORT_LINES,
    )


def test_large_merge_avoids_extra_scans_for_counts_and_new_source_id_checks(
    spark, awkward_data, tmp_path
):
    raw_df = read_table(spark, awkward_data, "listings")
    table_path = f"{tmp_path}/table"
    lines = staged(
        create_raw_export(
            spark,
            [
                (row_id, str(row_id) if row_id % 50 else "dear")
                for row_id in range(1_000)
            ],
        )
    )
    with session_settings(spark, {GROUP_ROWS_SETTING: "0"}):
        assert (
            measure_rows_scanned(
                spark, lambda: merge_ads(raw_df, ROW_ID, "listings", table_path)
            )
            <= 3 * raw_df.count()
        )
        rows_scanned = measure_rows_scanned(
            spark, lambda: merge_export(lines, table_path, f"{tmp_path}/quarantine")
        )
    assert rows_scanned <= 8 * lines.count() + raw_df.count()


def test_edge_case_exports_are_merged_and_rejects_quarantined_by_digest(
    spark, either_size, tmp_path
):
    def merge_and_collect(prices):
        return collect_sorted_rows(
            merge_export(
                create_raw_export(spark, prices), table_path, str(quarantine_path)
            ).select("source_id", PRICE)
        )

    table_path = f"{tmp_path}/table"
    quarantine_path = tmp_path / "quarantine"
    edge_case_prices = [
        (1, "5"),
        (1, "6"),
        (2, "5"),
        (3, ""),
        (4, "NaN"),
        (5, "dear"),
        (6, '"'),
    ]
    assert merge_and_collect([]) == []
    assert merge_and_collect(edge_case_prices) == [(1, 5.0), (1, 6.0), (3, None)]
    rejected_df = spark.read.parquet(str(quarantine_path)).drop("export")
    n_rejected, digest = rejected_df.selectExpr(
        "count(*)", "hex(bit_xor(xxhash64(*)))"
    ).first()
    assert n_rejected == 2 and {path.name for path in quarantine_path.iterdir()} == {
        "export=x0",
        f"export=x{digest}",
    }
    with pytest.raises(ValueError, match="name another source"):
        merge_and_collect([(3, "7")])
