"""Rent models: training, validation, comparison, interpretation and prediction."""

from pyspark.sql import DataFrame, SparkSession

from rentframe.plans import linear_pricing, location
from rentframe.plans.linear_pricing import HUBER_THRESHOLD, LinearPriceModel
from rentframe.plans.rental import (
    CITY,
    CLEAN_FLAGS,
    COORDINATES,
    NEIGHBORHOOD,
    PRICE,
    SURFACE,
    YEAR,
)
from rentframe.queries.inputs import (
    clean_table,
    build_merged_table,
    materialize_clean_table,
)
from rentframe.sources.tables import read_table
from rentframe.sources.workspace import new_shared_path

# Columns used by the small models that are trained on one year and evaluated on the next.
_MODEL_COMPARISON_COLUMNS = (PRICE, SURFACE, *CLEAN_FLAGS, YEAR, CITY, NEIGHBORHOOD)


def linear_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a ridge regression of log rent, and return its coefficients."""
    return _coefficients(
        spark, LinearPriceModel.fit(materialize_clean_table(spark, data_dir))
    )


def robust_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `linear_price_model`, but use Huber loss for robustness to outliers such as sale and placeholder prices."""
    return _coefficients(
        spark,
        LinearPriceModel.fit(materialize_clean_table(spark, data_dir), HUBER_THRESHOLD),
    )


def refresh_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the linear model after merging the export, and promote it only if it performs better on the test set."""
    merged = build_merged_table(spark, data_dir)
    model_dir = new_shared_path(spark, "linear_model")
    LinearPriceModel.fit(
        merged.where("source = 'listings'").where(~linear_pricing.is_test_row())
    ).save(spark, model_dir)
    return linear_pricing.refresh_model(merged, model_dir)


def amenity_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each amenity's rent premium per zone, controlling for size and the other amenities."""
    return linear_pricing.amenity_elasticity(materialize_clean_table(spark, data_dir))


def local_models_vs_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare local and global model error per neighborhood, training on 2021 and evaluating on 2022."""
    return linear_pricing.local_models_vs_global(
        clean_table(spark, data_dir, *_MODEL_COMPARISON_COLUMNS)
    )


def external_data_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lift from adding station distance and neighborhood income to a rent model."""
    ads = read_table(spark, data_dir, "listings")
    stations = location.nearest_stations(ads, read_table(spark, data_dir, "places"))
    incomes = location.neighborhood_incomes(
        ads, read_table(spark, data_dir, "neighborhood_incomes")
    )
    return linear_pricing.external_data_lift(
        clean_table(spark, data_dir, *_MODEL_COMPARISON_COLUMNS, *COORDINATES),
        stations,
        incomes,
    )


def _coefficients(spark: SparkSession, fitted: LinearPriceModel) -> DataFrame:
    fitted.save(spark, new_shared_path(spark, "linear_model"))
    return fitted.model.coefficient_table(spark)
