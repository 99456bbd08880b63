"""Streaming jobs that apply saved preprocessing parameters, models and price fences to incoming ads.

Each artifact is loaded once before the stream starts and never changes while it runs, so these jobs are stateless.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentframe.operators.distributions import iqr_fences
from rentframe.operators.joins import Lookup
from rentframe.operators.preprocessing import Preprocessor
from rentframe.operators.quantiles import GroupedValues
from rentframe.plans.cleaning import filter_priced, load_settings
from rentframe.plans.features import prepare_new_ads
from rentframe.plans.linear_pricing import LinearPriceModel
from rentframe.plans.rental import PLACE_LABELS, PRICE, ROOMS, ROW_ID, YEAR, ZONE
from rentframe.sources.tables import write_table
from rentframe.streaming.job import AppendJob, ForeachBatchJob

_PEER_GROUP = ["zone_name", ROOMS]


def build_preprocessing_job(
    arrivals: DataFrame, folder: str, params_path: str
) -> AppendJob:
    """Build a job that appends model-ready features using the cleaning and preprocessing saved at `params_path`."""
    spark = arrivals.sparkSession
    features = prepare_new_ads(
        arrivals,
        Preprocessor.load(spark, params_path),
        load_settings(spark, params_path),
    )
    return AppendJob(features, folder)


def build_scoring_job(
    arrivals: DataFrame, folder: str, model_path: str
) -> ForeachBatchJob:
    """A job that appends (id, predicted_price), by the `LinearPriceModel` that is live under `model`."""
    return ForeachBatchJob(
        arrivals,
        folder,
        LinearPriceModel.load(arrivals.sparkSession, model_path).predict,
    )


def write_price_fences(
    raw_ads: DataFrame, year: int, path: str, min_ads: int = 20
) -> DataFrame:
    """Write the IQR fences of one year's log rents for each zone and room count with at least `min_ads` ads."""
    log_rents = GroupedValues.of(
        _prepare_comparable_ads(raw_ads, year), _PEER_GROUP, F.log1p(PRICE)
    )
    return write_table(iqr_fences(log_rents, at_least=min_ads), path)


def build_price_alert_job(
    arrivals: DataFrame, folder: str, fences_path: str, year: int
) -> ForeachBatchJob:
    """Build a job that appends an alert for each ad of `year` whose rent is outside its peer group's saved fences."""
    fences = arrivals.sparkSession.read.parquet(fences_path)
    fence_lookup = Lookup(
        fences.select(*_PEER_GROUP, "fence_low", "fence_high"), _PEER_GROUP
    )
    is_low = F.log1p(PRICE) < F.col("fence_low")
    is_high = F.log1p(PRICE) > F.col("fence_high")

    def detect_outliers(ads: DataFrame) -> DataFrame:
        return fence_lookup.join(ads, "inner", is_low | is_high).select(
            ROW_ID,
            *_PEER_GROUP,
            F.col(PRICE).alias("price"),
            F.when(is_low, "low").otherwise("high").alias("side"),
            F.expm1(
                F.when(is_low, F.col("fence_low")).otherwise(F.col("fence_high"))
            ).alias("fence_price"),
        )

    return ForeachBatchJob(
        _prepare_comparable_ads(arrivals, year).select(ROW_ID, *_PEER_GROUP, PRICE),
        folder,
        detect_outliers,
    )


def _prepare_comparable_ads(raw_ads: DataFrame, year: int) -> DataFrame:
    return (
        filter_priced(raw_ads, ZONE)
        .where((F.col(ROOMS) > 0) & (F.col(YEAR) == year))
        .withColumnsRenamed(PLACE_LABELS)
    )
