"""Tables built from the ad event feed."""

from pyspark.sql import DataFrame, SparkSession

from rentframe.plans.feed import (
    CurrentAds,
    anonymised_locations,
    comparable_prices,
    write_monthly_listings,
)
from rentframe.sources.tables import read_table
from rentframe.sources.workspace import new_shared_path


def snap_ads_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publish or edit event with its exact location replaced by the centre of its 200 m grid cell."""
    return anonymised_locations(
        read_table(spark, data_dir, "ad_events"),
        read_table(spark, data_dir, "grid_cells"),
    )


def build_monthly_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per ad and month, with locations snapped to the grid and prices in constant pesos."""
    events, cells, price_index = (
        read_table(spark, data_dir, name)
        for name in ("ad_events", "grid_cells", "price_index")
    )
    return write_monthly_listings(
        events, cells, price_index, new_shared_path(spark, "monthly_listings")
    )


def upsert_current_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a table in batches and return the ads that are active after the last batch."""
    current_ads = CurrentAds(spark, new_shared_path(spark, "current_ads"))
    current_ads.catch_up(read_table(spark, data_dir, "ad_events"))
    return current_ads.read()


def comparable_ad_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rent of each active ad from its ten nearest neighbors with the same room count."""
    return comparable_prices(
        read_table(spark, data_dir, "ad_events"),
        read_table(spark, data_dir, "price_index"),
    )
