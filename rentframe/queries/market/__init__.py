"""Market reports: amenities, neighborhoods, trends and forecasts."""

from pyspark.sql import DataFrame, SparkSession

from rentframe.plans import market
from rentframe.plans.rental import (
    CITY,
    CLEAN_FLAGS,
    MONTH,
    NEIGHBORHOOD,
    PRICE,
    SURFACE,
    YEAR,
    ZONE,
)
from rentframe.queries.inputs import materialize_clean_table
from rentframe.sources.workspace import new_shared_path


def amenity_gap_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare median rent with and without each amenity, per zone."""
    return market.amenity_gap_by_zone(
        materialize_clean_table(spark, data_dir, PRICE, ZONE, *CLEAN_FLAGS)
    )


def amenity_bundle_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median rent per neighborhood for every combination of five amenities."""
    ads = materialize_clean_table(
        spark, data_dir, PRICE, CITY, NEIGHBORHOOD, *market.BUNDLE_AMENITIES
    )
    return market.amenity_bundle_prices(ads)


def neighborhood_price_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank neighborhoods within each zone by median rent per square metre."""
    ads = materialize_clean_table(
        spark, data_dir, PRICE, SURFACE, ZONE, CITY, NEIGHBORHOOD
    )
    return market.neighborhood_price_ranking(ads)


def monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median rent per zone and month, with month-over-month and year-over-year changes."""
    return market.monthly_price_trend(
        materialize_clean_table(spark, data_dir, PRICE, ZONE, YEAR, MONTH)
    )


def price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's median rent through 2023 by extrapolating its trend."""
    return market.price_forecast(
        materialize_clean_table(spark, data_dir, PRICE, CITY, YEAR, MONTH)
    )


def rent_cap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's 2023 rent with real annual growth capped at 0%, 2% or 5%."""
    return market.rent_cap_impact(
        materialize_clean_table(spark, data_dir, PRICE, CITY, YEAR, MONTH)
    )


def neighborhood_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group neighborhoods into four clusters by rent level and trend, and write them with cluster profiles."""
    ads = materialize_clean_table(
        spark, data_dir, CITY, NEIGHBORHOOD, YEAR, MONTH, PRICE, SURFACE, *CLEAN_FLAGS
    )
    return market.write_clusters(ads, new_shared_path(spark, "neighborhood_clusters"))
