"""Tests that approximate statistics match exact results within their documented error bounds."""

import numpy as np
import pytest

from rentframe.operators.distributions import approx_density_curve
from rentframe.operators.quantiles import GroupedValues
from rentframe.plans.rental import CITY, NEIGHBORHOOD, PREPROCESSING, PRICE, ZONE
from rentframe.queries import estimates
from rentframe.sources.tables import create_small_table
from tests.support import run_reference_sql


@pytest.fixture(params=["data", "awkward_data", "empty_data"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def ads(tables):
    pdf = run_reference_sql(tables, "raw_ads").to_pandas().drop(columns="row_id")
    return pdf.assign(id_grid=pdf.id_grid.astype("Int64").astype("string"))


def assert_rank_within_tolerance(sample, estimate, quantile, tolerance):
    assert sample.min() <= estimate <= sample.max()
    assert (sample < estimate).sum() <= (quantile + tolerance) * len(sample) + 1
    assert (sample <= estimate).sum() >= (quantile - tolerance) * len(sample) - 1


def assert_density_within_tolerance(curve, sample):
    if len(set(sample)) < 2:
        assert curve.empty
        return
    curve = curve.sort_values("point")
    bandwidth = sample.std(ddof=1) * len(sample) ** -0.2
    x = np.linspace(sample.min(), sample.max(), 200)
    exact = np.exp(-(((x[:, None] - sample) / bandwidth) ** 2) / 2).mean(axis=1) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    assert curve.x.to_numpy() == pytest.approx(x)
    assert (
        np.abs(curve.density.to_numpy() - exact).max() <= 0.01 * exact.max()
        and curve.density.min() >= 0
    )


def test_approx_cap_bounds_within_tolerance(spark, tables, ads):
    bounds = estimates.approx_cap_bounds(spark, tables).collect()
    assert len(bounds) == 7 * 5
    for row in bounds:
        sample = ads[row.column_name].dropna()
        assert row.n == len(sample) and (row.bound is None) == sample.empty
        if row.n:
            assert_rank_within_tolerance(sample, row.bound, row.level_pct / 100, 0.001)


def test_approx_distinct_counts_within_tolerance(spark, tables, ads):
    exact = {name: (ads[name].count(), ads[name].nunique()) for name in ads}
    exact["*"] = (len(ads), len(ads.drop_duplicates()))
    counts = estimates.approx_distinct_counts(spark, tables).collect()
    assert sorted(row.column_name for row in counts) == sorted(exact)
    for row in counts:
        n, n_distinct = exact[row.column_name]
        assert row.n == n and abs(row.approx_distinct - n_distinct) <= (
            max(0.05 * n_distinct, 2) if n else 0
        )


def test_approx_top_places_within_tolerance(spark, tables, ads):
    top_places = estimates.approx_top_places(spark, tables).collect()
    for name in ("id_grid", CITY, NEIGHBORHOOD):
        exact, n = ads[name].value_counts(), ads[name].count()
        approx_counts = {
            row.value: row.approx_n for row in top_places if row.column_name == name
        }
        assert (
            set(exact.index[exact >= 0.01 * n])
            <= set(approx_counts)
            <= set(exact.index[exact >= 0.005 * n])
        )
        assert all(
            abs(estimate - exact[value]) <= 0.005 * n
            for value, estimate in approx_counts.items()
        )


def test_approx_price_quartile_rollup_within_tolerance(spark, tables, ads):
    priced_ads = ads[ads[PRICE] > 0].assign(everywhere="all")
    levels = {"cell": "id_grid", "city": CITY, "zone": ZONE, "all": "everywhere"}
    exact = {
        (level, area): x.to_numpy()
        for level, name in levels.items()
        for area, x in priced_ads.groupby(name)[PRICE]
    }
    rollup_rows = estimates.approx_price_quartile_rollup(spark, tables).collect()
    assert len(rollup_rows) == len(exact)
    for row in rollup_rows:
        prices = exact[row.area_level, row.area]
        assert row.n == len(prices) and row.q1 <= row.median <= row.q3
        for estimate, level in [(row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)]:
            assert_rank_within_tolerance(prices, estimate, level, 0.01)


def test_approx_density_curves_within_tolerance(spark, tables):
    log_transformed = run_reference_sql(tables, "log_transform").to_pandas()
    curves = estimates.approx_density_curve(spark, tables).toPandas()
    for name in PREPROCESSING.log:
        assert_density_within_tolerance(
            curves[curves.column_name == name],
            log_transformed[name].dropna().to_numpy(),
        )


def test_approx_density_within_tolerance_for_peak_between_grid_points(spark):
    sample = np.concatenate(
        [np.random.default_rng(1).normal(100.5, 0.01, 20_000), [0.0, 199.0]]
    )
    df = create_small_table(spark, [[value] for value in sample.tolist()], "x double")
    assert_density_within_tolerance(
        approx_density_curve(GroupedValues.of_columns(df, ["x"])).toPandas(), sample
    )
