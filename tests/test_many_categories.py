"""Tests that encodings and models handle high-cardinality columns without growing the query plan."""

import numpy as np
import pandas as pd
import pytest
from rentframe.models.linear import Design, LinearModel
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    values,
)


def generate_ads(spark, zones, kinds=3, n_rows=15_000):
    """Generate ads whose rent depends on surface area and zone, with occasional nulls in zone and kind."""
    return spark.range(n_rows).selectExpr(
        "id",
        "id % 37 / 10 AS surface",
        f"IF(id % 101 = 0, NULL, string(id DIV 7 % {zones})) AS zone",
        f"string(nullif(id % {kinds + 1}, 0)) AS kind",
        "5 + surface + sin(ifnull(int(zone), 0)) + cos(id) / 10 AS log_rent",
        "expm1(log_rent) AS rent",
    )


def fit_linear_model(ads):
    return LinearModel.fit(
        ads,
        Design.fit(ads, ["surface"], [], ["zone", "kind"]),
        "log_rent",
        penalty=0.001,
    )


def assert_fit_matches_numpy(ads):
    pdf, model = ads.toPandas(), fit_linear_model(ads)
    features = pd.get_dummies(
        pdf[["surface", "zone", "kind"]], prefix_sep="=", dtype=float
    ).assign(intercept=1.0)
    x = features.to_numpy()
    ridge_penalty = np.diag(0.001 * len(pdf) * (features.columns != "intercept"))
    expected = np.linalg.solve(x.T @ x + ridge_penalty, x.T @ pdf.log_rent)
    assert_same_rows(
        collect_sorted_rows(model.coefficient_table(ads.sparkSession)),
        list(zip(features, expected, strict=True)),
    )
    assert values(
        model.predict(ads, "predicted").orderBy("id"), "predicted"
    ) == pytest.approx(x @ expected)


def test_linear_model_fits_two_high_cardinality_columns(spark):
    assert_fit_matches_numpy(generate_ads(spark, zones=1_500, kinds=400))


def test_linear_model_fits_when_categories_exceed_in_memory_limit(spark, as_if_large):
    assert_fit_matches_numpy(generate_ads(spark, zones=1_500, kinds=1))


def test_prediction_plan_does_not_grow_with_cardinality(spark):
    low_cardinality_plan, high_cardinality_plan = (
        get_physical_plan(fit_linear_model(ads).predict(ads, "predicted"))
        for ads in (generate_ads(spark, 4), generate_ads(spark, 1_500))
    )
    assert len(high_cardinality_plan) < 1.1 * len(low_cardinality_plan)
