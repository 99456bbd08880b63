"""Streaming queries. Each reads a table as a stream and runs until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from rentframe.plans.linear_pricing import TEST_YEAR, TRAINING_YEAR, LinearPriceModel
from rentframe.queries.inputs import store_preprocessing, materialize_clean_table
from rentframe.sources.schemas import STREAMED_TABLES
from rentframe.sources.tables import read_table, stream_table, table_path
from rentframe.sources.workspace import new_shared_path
from rentframe.streaming import scoring
from rentframe.streaming.feed import ActiveAds, WeeklyPrices
from rentframe.streaming.intake import (
    ExportIngestJob,
    QualityMonitor,
    clean_arriving_ads,
)


def stream_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate incoming raw ads, and append them to the clean table."""
    return clean_arriving_ads(
        _read_stream(spark, data_dir, "listings"),
        new_shared_path(spark, "clean_stream"),
    ).drain()


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route incoming export lines to a raw table or quarantine, and return the per-file ingestion log."""
    return ExportIngestJob(
        _read_stream(spark, data_dir, "export_lines"),
        new_shared_path(spark, "export_intake"),
    ).drain()


def stream_clean_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of incoming ads with invalid values, per listing month."""
    return QualityMonitor(
        _read_stream(spark, data_dir, "listings"),
        new_shared_path(spark, "quality_monitor"),
    ).drain()


def stream_apply_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform incoming holdout ads into features using saved parameters fitted on the development set."""
    ads_stream = _read_stream(spark, data_dir, "holdout_listings")
    parameters = store_preprocessing(spark, data_dir)
    return scoring.build_preprocessing_job(
        ads_stream, new_shared_path(spark, "feature_stream"), parameters
    ).drain()


def stream_score_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming holdout ads with a saved linear model trained on the development set."""
    job_dir = new_shared_path(spark, "price_stream")
    LinearPriceModel.fit(materialize_clean_table(spark, data_dir)).save(
        spark, f"{job_dir}/model"
    )
    ads_stream = _read_stream(spark, data_dir, "holdout_listings")
    return scoring.build_scoring_job(ads_stream, job_dir, f"{job_dir}/model").drain()


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming 2022 ads whose rent is an outlier relative to 2021 ads with the same zone and room count."""
    job_dir = new_shared_path(spark, "price_alerts")
    scoring.write_price_fences(
        read_table(spark, data_dir, "listings"), TRAINING_YEAR, f"{job_dir}/fences"
    )
    ads_stream = _read_stream(spark, data_dir, "listings")
    return scoring.build_price_alert_job(
        ads_stream, job_dir, f"{job_dir}/fences", TEST_YEAR
    ).drain()


def stream_weekly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed into weekly volume and mean log rent per zone, dropping duplicate and very late events."""
    return WeeklyPrices(
        _read_stream(spark, data_dir, "ad_events"),
        new_shared_path(spark, "weekly_prices"),
    ).drain()


def stream_active_ads_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the count and mean log rent of active ads per zone as ads are updated and withdrawn."""
    return ActiveAds(
        _read_stream(spark, data_dir, "ad_events"), new_shared_path(spark, "active_ads")
    ).drain()


def _read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_table(spark, table_path(data_dir, name), STREAMED_TABLES[name])
