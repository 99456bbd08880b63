"""Data profiling for raw ads: shape, duplicates, missing values and low-information columns."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentframe.operators import profiling, repeats
from rentframe.operators.profiling import Profile
from rentframe.plans.profile import write_profile_report
from rentframe.plans.rental import HOLDOUT_ID, RAW_CATEGORICALS, ROW_ID
from rentframe.queries.inputs import distinct_ads
from rentframe.sources.tables import read_table
from rentframe.sources.workspace import new_shared_path, staged


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report of the export's shape, duplicates, statistics and value counts; return a per-column summary."""
    return write_profile_report(
        read_table(spark, data_dir, "listings"),
        new_shared_path(spark, "profile_report"),
        ROW_ID,
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for the development and holdout sets, excluding ID columns."""
    shapes = [
        profiling.table_shape(_read_without_ids(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("listings", "holdout_listings")
    ]
    return reduce(DataFrame.unionByName, shapes)


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and non-null count of each raw column."""
    return profiling.column_info(_read_without_ids(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate raw ads, excluding first occurrences."""
    return repeats.duplicate_count(_read_without_ids(spark, data_dir))


def describe_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every raw column after deduplication."""
    return profiling.describe(staged(distinct_ads(spark, data_dir).drop(ROW_ID)))


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts and proportions for each categorical column, including nulls."""
    return Profile.of(distinct_ads(spark, data_dir), RAW_CATEGORICALS).frequencies()


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize missing values in each categorical column."""
    return profiling.null_profile(distinct_ads(spark, data_dir), RAW_CATEGORICALS)


def boolean_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect boolean-like categorical columns. Deduplication is skipped because it does not affect the result."""
    flags = profiling.flag_profile(
        read_table(spark, data_dir, "listings"), RAW_CATEGORICALS
    )
    return flags.select("column_name", "is_boolean_like")


def low_variance_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value distribution of each boolean-like column and flag those with low variance."""
    flags = profiling.flag_profile(distinct_ads(spark, data_dir), RAW_CATEGORICALS)
    return flags.where("is_boolean_like").drop("is_boolean_like")


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each categorical column: cardinality, null rate, and whether it is boolean-like and imbalanced."""
    return Profile.of(distinct_ads(spark, data_dir), RAW_CATEGORICALS).categorical()


def drop_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List low-information raw columns with the reason to drop each."""
    return Profile.of(distinct_ads(spark, data_dir).drop(ROW_ID)).drop_candidates(
        RAW_CATEGORICALS
    )


def _read_without_ids(
    spark: SparkSession, data_dir: str, name: str = "listings"
) -> DataFrame:
    return read_table(spark, data_dir, name).drop(ROW_ID, HOLDOUT_ID)
