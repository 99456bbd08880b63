"""Input tables and parameters shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from rentframe.operators.preprocessing import Preprocessor
from rentframe.operators.repeats import deduplicate, deduplicate_and_project
from rentframe.operators.selection import nan_to_null
from rentframe.plans.cleaning import clean_ads, merge_ads, merge_export
from rentframe.plans.rental import NUMERIC_FEATURES, PREPROCESSING, PRICE, ROW_ID
from rentframe.sources.tables import read_table
from rentframe.sources.workspace import new_shared_path, staged


def raw_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw development set, converting NaN to null."""
    return nan_to_null(read_table(spark, data_dir, "listings"))


def holdout_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw holdout ads for price prediction, converting NaN to null."""
    return nan_to_null(read_table(spark, data_dir, "holdout_listings"))


def distinct_ads(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Deduplicate the raw development set without cleaning it, optionally selecting only `columns`."""
    listings = read_table(spark, data_dir, "listings")
    return (
        deduplicate_and_project(listings, ROW_ID, lambda ads: ads, columns)
        if columns
        else deduplicate(listings, ROW_ID)
    )


def clean_table(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return the clean development set, optionally selecting only `columns`, for queries that scan it once."""
    return clean_ads(
        read_table(spark, data_dir, "listings"), names=list(dict.fromkeys(columns))
    )


def materialize_clean_table(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Materialize `clean_table` for queries that scan it multiple times."""
    return staged(clean_table(spark, data_dir, *columns))


def build_merged_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean development set, insert the export's ads that are not already present, and return the table."""
    output_dir = new_shared_path(spark, "merged_ads")
    merge_ads(
        read_table(spark, data_dir, "listings"),
        ROW_ID,
        "listings",
        f"{output_dir}/table",
    )
    return merge_export(
        read_table(spark, data_dir, "export_lines"),
        f"{output_dir}/table",
        f"{output_dir}/quarantine",
    )


def store_preprocessing(spark: SparkSession, data_dir: str) -> str:
    """Fit the preprocessor on the clean development set, save it, and return the output directory."""
    output_dir = new_shared_path(spark, "preprocessing")
    ads = materialize_clean_table(spark, data_dir, *NUMERIC_FEATURES, PRICE)
    Preprocessor.fit(ads, PREPROCESSING).save(spark, output_dir)
    return output_dir
