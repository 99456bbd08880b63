"""Test fitting, persisting and applying preprocessing: log transforms, capping, scaling and encoding."""

import math

import pytest
from pyspark.sql import functions as F
from rentframe.operators.preprocessing import (
    Bounds,
    PreprocessingSettings,
    Preprocessor,
    Scaling,
    cap,
    fit_bounds,
    fit_scalings,
    log_transform,
    standardize,
)
from rentframe.sources.tables import create_small_table
from tests.support import (
    NAN,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    values,
)


def numbers(spark, *items):
    return create_small_table(spark, [[item] for item in items], "x double")


def test_log_is_null_at_and_below_minus_one(spark):
    assert values(log_transform(numbers(spark, 0, -1, -2, None, NAN), ["x"]), "x") == [
        0,
        None,
        None,
        None,
        None,
    ]


def test_capping_interpolates_bounds_and_preserves_missing_values(spark):
    df = numbers(spark, 1, 2, 3, 4, 100, None, NAN)
    capped_df = cap(df, fit_bounds(df, ["x"], (0.01, 0.99)))
    assert values(capped_df, "x") == pytest.approx([1.04, 2, 3, 4, 96.16, None, None])


def test_all_null_column_gets_no_op_bounds(spark):
    bounds = fit_bounds(numbers(spark, None), ["x", "absent"], (0.01, 0.99))
    assert bounds == {"x": Bounds(None, None)}
    assert values(cap(numbers(spark, 5), bounds), "x") == [5]


@pytest.mark.parametrize("quantiles", [(0.9, 0.1), (-0.1, 0.5), (1, 99)])
def test_fit_bounds_rejects_invalid_quantiles(spark, quantiles):
    with pytest.raises(ValueError, match="uantile"):
        fit_bounds(numbers(spark, 1), ["x"], quantiles)


def test_z_scores_use_sample_stddev(spark):
    df = numbers(spark, 1, 2, 3, None)
    assert values(standardize(df, fit_scalings(df, ["x"])), "x") == [-1, 0, 1, None]
    assert fit_scalings(numbers(spark, 7), ["x"]) == {"x": Scaling(7, None)}


def test_constant_column_has_null_z_scores_regardless_of_partitioning(spark):
    df = spark.range(0, 100_003, numPartitions=7).select(F.lit(-58.4978).alias("x"))
    scalings = fit_scalings(df, ["x"])
    assert scalings == {"x": Scaling(-58.4978, 0.0)}
    assert values(standardize(numbers(spark, -58.4978, 6), scalings), "x") == [
        None,
        None,
    ]


def test_preprocessor_fits_steps_sequentially_and_round_trips(spark, tmp_path):
    settings = PreprocessingSettings(
        log=("x",), cap=("x",), cap_quantiles=(0.25, 0.75), standardize=("x",)
    )
    fitted = Preprocessor.fit(
        numbers(spark, *(math.expm1(x) for x in (0, 1, 2, 3, 40))), settings
    )
    assert_same_rows(
        collect_sorted_rows(fitted.parameters(spark)), [("x", 1.0, 3.0, 2.0, 1.0)]
    )
    fitted.save(spark, str(tmp_path))
    assert Preprocessor.load(spark, str(tmp_path)) == fitted
    transformed_df = fitted.transform(spark.range(1).select(F.expr("id + 1e9 AS x")))
    assert values(transformed_df, "x") == pytest.approx(
        [1.0]
    ) and "Exchange" not in get_physical_plan(transformed_df)


def test_load_from_empty_directory_reports_missing_file(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="preprocessing.json"):
        Preprocessor.load(spark, str(tmp_path))
