"""Linear models of log rent: a persisted baseline model and regression-based comparisons."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rentframe.functions.numbers import indicator, number, is_positive
from rentframe.models.least_squares import (
    cross_products,
    pooled,
    ridge_coefficients,
    root_mean_squared_error,
    row_vector,
)
from rentframe.models.linear import Design, LinearModel
from rentframe.models.normal_equations import CrossProducts
from rentframe.operators.cleaning import CleaningSettings, clean
from rentframe.operators.joins import Lookup
from rentframe.operators.preprocessing import Preprocessor
from rentframe.operators.tally import WEIGHT, Tally
from rentframe.plans import rental
from rentframe.plans.cleaning import filter_priced, save_settings, load_settings
from rentframe.plans.features import build_training_features
from rentframe.plans.rental import (
    CITY,
    MODEL_FLAGS,
    NEIGHBORHOOD,
    PLACE_LABELS,
    PRICE,
    SURFACE,
    YEAR,
    ZONE,
)
from rentframe.session import map_concurrently
from rentframe.sources.tables import create_small_table
from rentframe.sources.versions import (
    live_version_path,
    promote_version,
    new_version_path,
)
from rentframe.sources.workspace import checkpoint

PENALTY = 0.001

# Neighborhoods have few rows, so their models need stronger regularisation.
LOCAL_PENALTY = 0.01

# Residuals of up to about 30% of the rent are treated as ordinary noise.
HUBER_THRESHOLD = 0.3

TRAINING_YEAR, TEST_YEAR = 2021, 2022

# A smaller RMSE improvement may be floating-point noise and doesn't justify replacing the live model.
_MIN_IMPROVEMENT = 1e-9

_NUMERIC_TERMS = (SURFACE, *rental.COUNTS, *rental.COORDINATES, rental.ELAPSED_MONTHS)


@dataclass(frozen=True)
class LinearPriceModel:
    """A linear model of log rent, bundled with its cleaning settings and fitted preprocessor."""

    cleaning: CleaningSettings
    preprocessor: Preprocessor
    model: LinearModel

    @classmethod
    def fit(
        cls,
        clean_ads: DataFrame,
        huber_threshold: float | None = None,
        penalty: float = PENALTY,
        cleaning: CleaningSettings = rental.CLEANING,
    ) -> Self:
        """Fit by least squares or, given `huber_threshold`, with Huber loss to downweight sale and placeholder prices.

        Scans the ads twice: for the value counts that determine bounds, scaling and means, then for the regression.
        """
        has_target = {"_has_target": F.log1p(number(PRICE)).isNotNull()}
        value_counts = Tally(
            clean_ads,
            [*rental.NUMERIC_FEATURES, *_NUMERIC_TERMS],
            by=has_target,
            read_whole=True,
        )
        train_df, preprocessor = build_training_features(clean_ads, value_counts)
        numeric_df = preprocessor.transform(
            value_counts.rows(_NUMERIC_TERMS).where("_has_target")
        )
        design = Design.fit(
            numeric_df, _NUMERIC_TERMS, MODEL_FLAGS, (ZONE, rental.CONDITION), WEIGHT
        )
        return cls(
            cleaning,
            preprocessor,
            LinearModel.fit(train_df, design, PRICE, penalty, huber_threshold),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the live version."""
        return cls.load_version(spark, live_version_path(spark, folder))

    @classmethod
    def load_version(cls, spark: SparkSession, version_path: str) -> Self:
        """Load a model version written by `save_version`."""
        return cls(
            load_settings(spark, version_path),
            Preprocessor.load(spark, version_path),
            LinearModel.load(spark, version_path),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save and promote a new version. On failure, the previous version stays live."""
        promote_version(spark, self.save_version(spark, folder))

    def save_version(self, spark: SparkSession, folder: str) -> str:
        """Save a new version without promoting it, and return its path."""
        version_path = new_version_path(folder)
        save_settings(spark, version_path, self.cleaning)
        self.preprocessor.save(spark, version_path)
        self.model.save(spark, version_path)
        return version_path

    def predict(
        self, raw_ads: DataFrame, id_column: str = rental.HOLDOUT_ID
    ) -> DataFrame:
        """(id, predicted_price) for raw ads."""
        scored = self._with_log_price(clean(raw_ads, self.cleaning))
        return scored.select(id_column, F.expm1("log_price").alias("predicted_price"))

    def errors(self, clean_ads: DataFrame) -> Row:
        """Evaluate the model on ads with a positive price and return (n_test, rmse_log, rmse_pesos)."""
        scored = self._with_log_price(
            filter_priced(clean_ads).withColumn("actual", F.col(PRICE))
        )
        return scored.selectExpr(
            "count(*) AS n_test",
            "sqrt(avg(pow(log_price - log1p(actual), 2))) AS rmse_log",
            "sqrt(avg(pow(expm1(log_price) - actual, 2))) AS rmse_pesos",
        ).first()

    def _with_log_price(self, clean_ads: DataFrame) -> DataFrame:
        return self.model.predict(self.preprocessor.transform(clean_ads), "log_price")


def is_test_row() -> Column:
    """Return a predicate for the 20% of a merged table that is held out from training for model comparison."""
    return F.col("source_id") % 5 == 0


def refresh_model(merged_ads: DataFrame, folder: str) -> DataFrame:
    """Fit a candidate on a merged table and promote it if it outperforms the live model on the test set.

    Returns (model, n_train, n_test, rmse_log, rmse_pesos, is_live) for `current` and `candidate`. Both are loaded from
    storage for evaluation. If the live model was trained on test rows, data leakage gives it an unfair advantage.
    """
    spark = merged_ads.sparkSession
    current_path = live_version_path(merged_ads.sparkSession, folder)
    candidate = LinearPriceModel.fit(
        merged_ads.where(~is_test_row()), cleaning=load_settings(spark, current_path)
    )
    version_paths = {
        "current": current_path,
        "candidate": candidate.save_version(spark, folder),
    }

    def evaluate_version(version_path: str) -> Row:
        price_model = LinearPriceModel.load_version(spark, version_path)
        return Row(
            n_train=price_model.model.n_rows,
            **price_model.errors(merged_ads.where(is_test_row())).asDict(),
        )

    results = dict(
        zip(
            version_paths,
            map_concurrently(spark, evaluate_version, version_paths.values()),
            strict=True,
        )
    )
    current_rmse, candidate_rmse = (
        math.inf if result.rmse_log is None else result.rmse_log
        for result in results.values()
    )
    best_version = (
        "candidate" if candidate_rmse < current_rmse - _MIN_IMPROVEMENT else "current"
    )
    if best_version == "candidate":
        promote_version(spark, version_paths[best_version])
    schema = "model string, n_train bigint, n_test bigint, rmse_log double, rmse_pesos double, is_live boolean"
    return create_small_table(
        spark,
        [(name, *result, name == best_version) for name, result in results.items()],
        schema,
    )


def amenity_elasticity(clean_ads: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Estimate each amenity's percentage effect on rent per zone, controlling for size and the other amenities.

    The effect is null where all or none of a zone's ads have the amenity.
    """
    train_df = (
        build_training_features(clean_ads)[0]
        .dropna(subset=[SURFACE, ZONE])
        .withColumnsRenamed(PLACE_LABELS)
    )
    features = [*map(indicator, MODEL_FLAGS), F.col(SURFACE)]
    zone_products = cross_products(
        train_df.select("zone_name", row_vector(features, F.col(PRICE))),
        len(features),
        ["zone_name"],
    )
    # The cross-product matrix starts with the feature sums, and a flag's sum is its number of true values.
    return (
        zone_products.withColumn(
            "coefficients", ridge_coefficients(F.col("n"), F.col("sums"), penalty)
        )
        .select("*", F.posexplode(F.lit(list(MODEL_FLAGS))).alias("term", "amenity"))
        .withColumn("n_true", F.expr("bigint(sums[term + 1])"))
        .withColumn(
            "effect_pct",
            F.expr("IF(n_true IN (0, n), NULL, 100 * expm1(coefficients[term + 1]))"),
        )
        .select("zone_name", "amenity", "n", "n_true", "effect_pct")
    )


def local_models_vs_global(
    clean_ads: DataFrame, min_training_ads: int = 20
) -> DataFrame:
    """Compare the test-year RMSE of a local model with that of the global model for each neighborhood."""
    group_keys = ["city", "neighborhood"]
    features = _size_and_amenity_features()
    ads = _filter_train_test_years(clean_ads, CITY, NEIGHBORHOOD).withColumnsRenamed(
        PLACE_LABELS
    )
    vectors = ads.select(*group_keys, YEAR, row_vector(features, F.log1p(PRICE)))
    products = checkpoint(cross_products(vectors, len(features), [*group_keys, YEAR]))
    training, test = (
        products.where(F.col(YEAR) == year) for year in (TRAINING_YEAR, TEST_YEAR)
    )
    global_products = pooled(training)
    global_coefficients = F.lit(
        global_products.solve(LOCAL_PENALTY).tolist() if global_products else None
    ).cast("array<double>")
    count, sums = F.col("n"), F.col("sums")
    local_models = training.where(count >= min_training_ads).select(
        *group_keys,
        count.alias("n_train"),
        ridge_coefficients(count, sums, LOCAL_PENALTY).alias("own"),
    )
    return local_models.join(test, group_keys).select(
        *group_keys,
        "n_train",
        count.alias("n_test"),
        root_mean_squared_error(count, sums, F.col("own")).alias("rmse_local"),
        root_mean_squared_error(count, sums, global_coefficients).alias("rmse_global"),
    )


def external_data_lift(
    clean_ads: DataFrame, stations: Lookup, incomes: Lookup
) -> DataFrame:
    """Compare the test-year RMSE of a base model with variants that add station distance, income or both.

    All four models use the same training and test sets, computed in a single scan.
    """
    ads = incomes.join(
        stations.join(_filter_train_test_years(clean_ads), "inner"), "inner"
    ).where(is_positive("mean_income"))
    features = [
        *_size_and_amenity_features(),
        F.log1p("distance_m"),
        F.log("mean_income"),
    ]
    *base_indices, transit_index, income_index = range(len(features))
    variants = {
        "base": base_indices,
        "transit": [*base_indices, transit_index],
        "income": [*base_indices, income_index],
        "both": range(len(features)),
    }
    products_df = cross_products(
        ads.select(YEAR, row_vector(features, F.log1p(PRICE))), len(features), [YEAR]
    )
    products_by_year = {
        year: CrossProducts(n, sums) for year, n, sums in products_df.collect()
    }
    training = products_by_year.get(TRAINING_YEAR)
    test = products_by_year.get(TEST_YEAR)

    def compute_rmse(feature_indices: list[int]) -> float | None:
        if not (training and test):
            return None
        return math.sqrt(
            test.of_terms(feature_indices).mean_squared_error(
                training.of_terms(feature_indices).solve(PENALTY)
            )
        )

    split_sizes = [split.n if split else 0 for split in (training, test)]
    rows = [
        (name, *split_sizes, compute_rmse(list(feature_indices)))
        for name, feature_indices in variants.items()
    ]
    return create_small_table(
        clean_ads.sparkSession,
        rows,
        "model string, n_train bigint, n_test bigint, rmse_log double",
    )


def _size_and_amenity_features() -> list[Column]:
    return [F.log1p(SURFACE), *map(indicator, rental.CLEAN_FLAGS)]


def _filter_train_test_years(clean_ads: DataFrame, *required_columns: str) -> DataFrame:
    return filter_priced(clean_ads, *required_columns).where(
        is_positive(SURFACE) & F.col(YEAR).isin(TRAINING_YEAR, TEST_YEAR)
    )
