"""Column selection, row filtering and sampling for raw ads."""

from pyspark.sql import DataFrame, SparkSession

from rentframe.operators import sampling, selection
from rentframe.plans.rental import (
    COORDINATES,
    EMPTY_COLUMNS,
    HOLDOUT_ID,
    PRICE,
    ROOMS,
    ROW_ID,
    SURFACE,
    ZONE,
)
from rentframe.queries.inputs import holdout_ads, raw_ads
from rentframe.sources.tables import read_table

SAMPLE_SIZE = 1_000


def select_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the requested columns that exist in the holdout set. Matching is case-sensitive."""
    requested_columns = [HOLDOUT_ID, PRICE, ZONE, ROOMS, "PILETA", SURFACE, "sum"]
    return selection.select_existing(holdout_ads(spark, data_dir), requested_columns)


def select_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric columns of the raw ads based on the schema."""
    return selection.select_numeric(raw_ads(spark, data_dir))


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop constant and nearly empty columns from the raw ads."""
    return selection.drop_columns(raw_ads(spark, data_dir), EMPTY_COLUMNS)


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop ads missing the price or either coordinate, since they cannot be plotted on a price map."""
    non_null_ads = selection.drop_null_rows(
        read_table(spark, data_dir, "listings"), [*COORDINATES, PRICE]
    )
    return non_null_ads.select(ROW_ID, "id_grid", *COORDINATES, PRICE)


def filter_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to ads with a pool, accepting spelling variants of the flag value."""
    ads_with_pool = selection.filter_flag(raw_ads(spark, data_dir), "pileta")
    return ads_with_pool.select(ROW_ID, "id_grid", ZONE, SURFACE, PRICE)


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the export."""
    return selection.head_rows(raw_ads(spark, data_dir), [ROW_ID])


def sample_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 1,000 ads that have a price and coordinates."""
    return sampling.sample_rows(
        drop_null_rows(spark, data_dir).drop("id_grid"), [ROW_ID], SAMPLE_SIZE
    )
