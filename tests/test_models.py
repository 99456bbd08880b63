"""Test linear models against closed-form solutions, and the rent model on holdout accuracy."""

import numpy as np
import pandas as pd
import pytest

from rentframe.models.clustering import with_clusters
from rentframe.plans.market import write_clusters
from rentframe.plans.rental import (
    CLEAN_FLAGS,
    CONDITION,
    COUNTS,
    MODEL_FLAGS,
    NEIGHBORHOOD,
    PRICE,
    SURFACE,
    ZONE,
)
from rentframe.queries import streams
from rentframe.queries import pricing as queries
from rentframe.queries.inputs import materialize_clean_table
from rentframe.sources.tables import read_table, create_small_table
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_reference_sql,
    values,
)

NUMERIC_FEATURES = [SURFACE, *COUNTS, "longitude", "latitude", "meses_desde_comienzo"]
HALF_YEAR_COLUMNS = ["h1", "h2", "h3", "h4"]


@pytest.fixture(params=["data", "awkward_data"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def clean_ads(spark, small_data):
    return materialize_clean_table(spark, small_data)


def load_reference_pandas_df(data_dir, query_name):
    return run_reference_sql(data_dir, query_name).to_pandas()


def fit_reference_ridge(features, y, penalty, weights=1.0):
    """Fit ridge regression by augmented least squares, without forming the normal equations."""
    x = np.column_stack([np.ones(len(y)), features]) * np.sqrt(weights).reshape(-1, 1)
    penalty_rows = np.sqrt(penalty * len(y)) * np.eye(x.shape[1])[1:]
    return np.linalg.lstsq(
        np.vstack([x, penalty_rows]),
        np.append(y * np.sqrt(weights), np.zeros(len(penalty_rows))),
    )[0]


def compute_residuals(coefficients, features, y):
    return np.asarray(y - coefficients[0] - np.asarray(features) @ coefficients[1:])


def compute_rmse(residuals):
    return float(np.sqrt(np.mean(np.square(residuals))))


def build_design_matrix(pdf, train):
    indicators = {
        f"{name}={value}": pdf[name] == value
        for name in (ZONE, CONDITION)
        for value in train[name].dropna().unique()
    }
    parts = [
        pdf[NUMERIC_FEATURES].fillna(train[NUMERIC_FEATURES].mean()),
        pdf[list(MODEL_FLAGS)].eq(True),
        pd.DataFrame(indicators),
    ]
    return pd.concat(parts, axis=1).astype(float)


def build_size_and_amenity_features(ads):
    return (
        ads[list(CLEAN_FLAGS)]
        .eq(True)
        .astype(float)
        .assign(size=np.log1p(ads[SURFACE]))
    )


def test_linear_coefficients_and_streaming_predictions_match_reference(spark, tables):
    train = load_reference_pandas_df(tables, "model_input_table")
    holdout = load_reference_pandas_df(tables, "apply_preprocessing")
    features = build_design_matrix(train, train)
    coefficients = fit_reference_ridge(features, train[PRICE], 0.001)
    expected = list(zip(["intercept", *features], coefficients.tolist(), strict=True))
    assert_same_rows(
        collect_sorted_rows(queries.linear_price_model(spark, tables)), expected
    )
    holdout["luxuryamenities"] = (
        holdout[["businesscenter", "jacuzzi", "canchatennis"]].eq(True).any(axis=1)
    )
    prices = np.expm1(
        -compute_residuals(coefficients, build_design_matrix(holdout, train), 0)
    )
    assert_same_rows(
        collect_sorted_rows(streams.stream_score_prices(spark, tables)),
        list(zip(holdout.id, prices, strict=True)),
    )


def test_refresh_reports_rmse_of_current_and_candidate_models(spark, awkward_data):
    ads = load_reference_pandas_df(awkward_data, "merge_new_export")
    log_columns = {
        name: np.log1p(ads[name].where(ads[name] > -1)) for name in (SURFACE, PRICE)
    }
    is_luxury = ads[["businesscenter", "jacuzzi", "canchatennis"]].eq(True).any(axis=1)
    ads, holdout_mask, expected = (
        ads.assign(**log_columns, luxuryamenities=is_luxury),
        ads.source_id % 5 == 0,
        [],
    )
    for model, train_mask in {
        "current": ~holdout_mask & (ads.source == "listings"),
        "candidate": ~holdout_mask,
    }.items():
        pdf, cap_cols, scale_cols = (
            ads.copy(),
            [SURFACE, *COUNTS],
            [SURFACE, "longitude", "latitude"],
        )
        pdf[cap_cols] = pdf[cap_cols].clip(
            *(pdf[cap_cols][train_mask].quantile(level) for level in (0.01, 0.99)),
            axis=1,
        )
        pdf[scale_cols] = (pdf[scale_cols] - pdf[scale_cols][train_mask].mean()) / pdf[
            scale_cols
        ][train_mask].std()
        train = pdf[train_mask].dropna(subset=PRICE)
        test = pdf[holdout_mask & (pdf[PRICE] > 0)]
        coefficients = fit_reference_ridge(
            build_design_matrix(train, train), train[PRICE], 0.001
        )
        residuals = compute_residuals(
            coefficients, build_design_matrix(test, train), test[PRICE]
        )
        peso_residuals = np.expm1(test[PRICE]) - np.expm1(test[PRICE] - residuals)
        expected.append(
            (
                model,
                len(train),
                len(test),
                compute_rmse(residuals),
                compute_rmse(peso_residuals),
            )
        )
    best = min(expected, key=lambda row: row[3])
    report = collect_sorted_rows(queries.refresh_price_model(spark, awkward_data))
    assert_same_rows(report, [(*row, row is best) for row in expected], 1e-8)


def test_robust_fit_minimizes_huber_loss(spark, tables):
    train = load_reference_pandas_df(tables, "model_input_table")
    features = build_design_matrix(train, train)
    y = train[PRICE]

    def loss(coefficients):
        abs_error = np.abs(compute_residuals(coefficients, features, y))
        return (
            np.where(abs_error <= 0.3, abs_error**2, 0.6 * abs_error - 0.09).mean()
            + 0.001 * np.square(coefficients[1:]).sum()
        )

    reference = fit_reference_ridge(features, y, 0.001)
    for _ in range(60):
        reference = fit_reference_ridge(
            features,
            y,
            0.001,
            0.3 / np.maximum(np.abs(compute_residuals(reference, features, y)), 0.3),
        )
    fitted = dict(queries.robust_price_model(spark, tables).collect())
    assert loss(
        np.array([fitted[term] for term in ["intercept", *features]])
    ) <= 1.00001 * loss(reference)


def test_amenity_effects_per_zone(spark, tables):
    expected = []
    for zone, ads in (
        load_reference_pandas_df(tables, "model_input_table")
        .dropna(subset=SURFACE)
        .groupby(ZONE)
    ):
        flags = ads[list(MODEL_FLAGS)].eq(True)
        coefficients = fit_reference_ridge(
            flags.astype(float).assign(size=ads[SURFACE]), ads[PRICE], 0.001
        )
        for name, coefficient in zip(flags, coefficients[1:-1], strict=True):
            effect = 100 * np.expm1(coefficient) if flags[name].nunique() == 2 else None
            expected.append((zone, name, len(ads), flags[name].sum(), effect))
    assert_same_rows(
        collect_sorted_rows(queries.amenity_elasticity(spark, tables)), expected, 1e-8
    )


def test_local_and_global_model_rmse_match_reference(spark, tables):
    ads = (
        load_reference_pandas_df(tables, "priced_ads")
        .dropna(subset=["city", "neighborhood"])
        .query("stotalm2 > 0")
    )

    def build_dataset(pdf, year):
        return build_size_and_amenity_features(pdf[pdf.year == year]), np.log1p(
            pdf.price[pdf.year == year]
        )

    global_model = fit_reference_ridge(*build_dataset(ads, 2021), 0.01)
    expected = []
    for key, group in ads.groupby(["city", "neighborhood"]):
        n_train = (group.year == 2021).sum()
        n_test = (group.year == 2022).sum()
        if n_train >= 20 and n_test:
            models = (
                fit_reference_ridge(*build_dataset(group, 2021), 0.01),
                global_model,
            )
            expected.append(
                (
                    *key,
                    n_train,
                    n_test,
                    *(
                        compute_rmse(compute_residuals(m, *build_dataset(group, 2022)))
                        for m in models
                    ),
                )
            )
    assert expected
    assert_same_rows(
        collect_sorted_rows(queries.local_models_vs_global(spark, tables)), expected
    )


def test_external_data_lift_matches_reference(spark, tables):
    ads = (
        load_reference_pandas_df(tables, "priced_ads")
        .merge(load_reference_pandas_df(tables, "nearest_station"))
        .merge(load_reference_pandas_df(tables, "income_enrichment"))
    )
    ads = ads.query("stotalm2 > 0 and distance_m >= 0 and mean_income > 0")
    extra_features = {
        "transit": np.log1p(ads.distance_m),
        "income": np.log(ads.mean_income),
    }
    train_mask = ads.year == 2021
    test_mask = ads.year == 2022
    y = np.log1p(ads.price)
    expected = []
    for model, extra_cols in {
        "base": [],
        "transit": ["transit"],
        "income": ["income"],
        "both": list(extra_features),
    }.items():
        features = build_size_and_amenity_features(ads).assign(
            **{name: extra_features[name] for name in extra_cols}
        )
        rmse = compute_rmse(
            compute_residuals(
                fit_reference_ridge(features[train_mask], y[train_mask], 0.001),
                features[test_mask],
                y[test_mask],
            )
        )
        expected.append((model, train_mask.sum(), test_mask.sum(), rmse))
    assert_same_rows(
        collect_sorted_rows(queries.external_data_lift(spark, tables)), expected
    )


def compute_best_kmeans_cost(vectors, n_clusters):
    """Return the lowest within-cluster sum of squares over random restarts of Lloyd's algorithm."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(200):
        centroids = vectors[rng.choice(len(vectors), n_clusters, replace=False)]
        for _ in range(30):
            sq_distances = np.square(vectors[:, None] - centroids).sum(axis=2)
            centroids = np.array(
                [
                    vectors[sq_distances.argmin(axis=1) == k].mean(axis=0)
                    for k in set(sq_distances.argmin(axis=1))
                ]
            )
        costs.append(sq_distances.min(axis=1).sum())
    return min(costs)


def test_clusters_are_compact_converged_and_numbered_by_price(spark, tables, tmp_path):
    ads = load_reference_pandas_df(tables, "priced_ads").query(
        "stotalm2 > 0 and year in (2021, 2022) and mes_listing > 0"
    )
    ads = ads.assign(
        half=2 * (ads.year - 2021) + (ads.mes_listing > 6),
        x=np.log(ads.price / ads.stotalm2),
    )
    half_year_stats = (
        ads.groupby(["city", "neighborhood", "half"])
        .x.agg(["median", "size"])
        .query("size >= 3")
    )
    expected = half_year_stats["median"].unstack().dropna().sort_index()

    members = write_clusters(
        materialize_clean_table(spark, tables), str(tmp_path)
    ).toPandas()
    members = members.set_index(["city", "neighborhood"]).sort_index()
    vectors = members[HALF_YEAR_COLUMNS].to_numpy()
    centroids = members.groupby("cluster")[HALF_YEAR_COLUMNS].mean()
    assert list(members.index) == list(expected.index) and vectors == pytest.approx(
        expected.to_numpy()
    )
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids.sum(axis=1).is_monotonic_increasing
    )
    distances = np.linalg.norm(vectors[:, None] - centroids.to_numpy(), axis=2)
    assigned_distances = distances[np.arange(len(vectors)), members.cluster - 1]
    assert (assigned_distances <= distances.min(axis=1) + 0.001).all() and np.square(
        assigned_distances
    ).sum() <= 1.1 * compute_best_kmeans_cost(vectors, 4)

    profiles = spark.read.parquet(f"{tmp_path}/profiles").orderBy("cluster").toPandas()
    assert profiles.n_neighborhoods.sum() == len(members)
    assert profiles[HALF_YEAR_COLUMNS].to_numpy() == pytest.approx(centroids.to_numpy())


def test_each_distinct_vector_gets_own_cluster_when_fewer_than_k(spark):
    df = create_small_table(spark, [(1, 5.0), (2, 1.0), (3, 5.0)], "id int, x double")
    assert values(with_clusters(df, ["x"], clusters=4).orderBy("id"), "cluster") == [
        2,
        1,
        2,
    ]


def test_clusters_seeded_from_small_sample_are_refined_on_all_rows(spark):
    df = spark.range(900).selectExpr("id", "id % 3 * 10 + id / 900 AS x")
    clustered_df = with_clusters(df, ["x"], clusters=3, seeding_rows=12)
    assert all(row.cluster == row.id % 3 + 1 for row in clustered_df.collect())
