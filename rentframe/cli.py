"""Command-line interface: one subcommand per job, with input and output paths as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rentframe.operators.cleaning import CleaningSettings
from rentframe.operators.preprocessing import PreprocessingSettings, Preprocessor
from rentframe.plans import (
    cleaning,
    features,
    feed,
    linear_pricing,
    place_names,
    pricing,
    rental,
)
from rentframe.plans.analysis import Analysis
from rentframe.plans.linear_pricing import LinearPriceModel
from rentframe.plans.profile import write_profile_report
from rentframe.queries.catalog import all_queries
from rentframe.session import build_session
from rentframe.sources.csv_files import lines_by_header
from rentframe.sources.csv_records import CsvFiles
from rentframe.sources.documents import load_document
from rentframe.sources.schemas import (
    AD_EVENTS,
    EXPORT,
    EXPORT_LINES,
    HOLDOUT_LISTINGS,
    LISTINGS,
)
from rentframe.sources.tables import stream_table, write_table
from rentframe.sources.workspace import staging_scope
from rentframe.streaming import scoring
from rentframe.streaming.feed import ActiveAds, WeeklyPrices
from rentframe.streaming.intake import (
    ExportIngestJob,
    QualityMonitor,
    clean_arriving_ads,
)
from rentframe.streaming.job import StreamJob

_PREVIEW_ROWS = 50
_COMMANDS: list[Callable] = []


def _command(function: Callable) -> Callable:
    """Register a function as a subcommand. The CLI shows a returned DataFrame and runs a returned streaming job."""
    _COMMANDS.append(function)
    return function


@_command
def import_export(
    spark: SparkSession, export: str, output: str, quarantine: str
) -> None:
    """Import a CSV export as a table of raw ads, quarantining malformed records."""
    ads = cleaning.read_csv_folder(spark, export, EXPORT, quarantine)
    write_table(ads.withColumnRenamed("line_id", rental.ROW_ID), output)


@_command
def import_holdout(
    spark: SparkSession, export: str, output: str, quarantine: str
) -> None:
    """Import a CSV export of holdout ads, which have an ID but no price."""
    write_table(
        cleaning.read_csv_folder(spark, export, HOLDOUT_LISTINGS, quarantine).drop(
            "line_id"
        ),
        output,
    )


@_command
def profile(spark: SparkSession, raw: str, output: str) -> DataFrame:
    """Write a profile of raw ads: shape, duplicates, summary statistics and value counts."""
    return write_profile_report(
        spark.read.parquet(raw).drop(rental.ROW_ID, rental.HOLDOUT_ID), output
    )


@_command
def clean(spark: SparkSession, raw: str, output: str, settings: str = "") -> None:
    """Deduplicate and clean raw ads, then write the clean table."""
    cleaning.write_clean_table(
        spark.read.parquet(raw), output, _load_cleaning_settings(spark, settings)
    )


@_command
def clean_export(
    spark: SparkSession, export: str, output: str, quarantine: str, settings: str = ""
) -> None:
    """Clean a CSV export and write it to a CSV directory, quarantining malformed lines."""
    cleaning.write_clean_csv(
        _export_lines(spark, export),
        output,
        quarantine,
        _load_cleaning_settings(spark, settings),
    )


@_command
def merge_listings(
    spark: SparkSession, raw: str, source: str, table: str, settings: str = ""
) -> None:
    """Create a mergeable clean table from raw ads, or insert only the new ads if it already exists."""
    cleaning.merge_ads(
        spark.read.parquet(raw),
        rental.ROW_ID,
        source,
        table,
        _load_cleaning_settings(spark, settings),
    )


@_command
def merge_export(
    spark: SparkSession,
    export: str,
    source: str,
    table: str,
    quarantine: str,
    settings: str = "",
) -> None:
    """Insert ads from a CSV export into a mergeable clean table, skipping those already present."""
    lines = _export_lines(spark, export)
    cleaning.merge_export(
        lines, table, quarantine, source, _load_cleaning_settings(spark, settings)
    )


@_command
def analyse(spark: SparkSession, clean_table: str, output: str) -> DataFrame:
    """Write the data for every exploratory analysis chart of a clean table (Parquet or CSV)."""
    return Analysis(cleaning.read_clean_table(spark, clean_table)).write_report(output)


@_command
def build_features(
    spark: SparkSession, clean_table: str, output: str, settings: str = ""
) -> DataFrame:
    """Fit the preprocessor and save it with the features."""
    config = (
        load_document(spark, settings, PreprocessingSettings)
        if settings
        else rental.PREPROCESSING
    )
    _, preprocessor = features.write_features(
        cleaning.read_clean_table(spark, clean_table), output, config
    )
    cleaning.save_settings(spark, output, cleaning.load_settings(spark, clean_table))
    return preprocessor.parameters(spark)


@_command
def prepare(spark: SparkSession, raw: str, parameters: str, output: str) -> None:
    """Clean and transform new ads with the parameters that build-features stored."""
    preprocessor = Preprocessor.load(spark, parameters)
    settings = cleaning.load_settings(spark, parameters)
    write_table(
        features.prepare_new_ads(spark.read.parquet(raw), preprocessor, settings),
        output,
    )


@_command
def price_map(
    spark: SparkSession, clean_table: str, output: str, sample_size: int = 0
) -> None:
    """Write the price map points, or a deterministic sample of --sample-size points."""
    write_table(
        Analysis(cleaning.read_clean_table(spark, clean_table)).price_map(sample_size),
        output,
    )


@_command
def density_curves(spark: SparkSession, clean_table: str, output: str) -> None:
    """Write the density curves to overlay on the feature histograms."""
    write_table(
        Analysis(
            cleaning.read_clean_table(spark, clean_table)
        ).feature_density_curves(),
        output,
    )


@_command
def resolve_places(spark: SparkSession, clean_table: str, output: str) -> None:
    """Write the clean ads with their resolved city and neighborhood."""
    write_table(
        place_names.resolve_places(cleaning.read_clean_table(spark, clean_table)),
        output,
    )


@_command
def train(
    spark: SparkSession, clean_table: str, model: str, id_columns: str = ""
) -> None:
    """Train the default rent model and save it with its validation error."""
    settings = cleaning.load_settings(spark, clean_table)
    pricing.train(
        _read_ads_with_row_id(spark, clean_table, id_columns), model, cleaning=settings
    )


@_command
def train_linear(
    spark: SparkSession, clean_table: str, model: str, withhold: bool = False
) -> DataFrame:
    """Train and save the linear rent model; --withhold excludes the test set used by refresh-model."""
    ads = cleaning.read_clean_table(spark, clean_table)
    settings = cleaning.load_settings(spark, clean_table)
    fitted = LinearPriceModel.fit(
        ads.where(~linear_pricing.is_test_row()) if withhold else ads, cleaning=settings
    )
    fitted.save(spark, model)
    return fitted.model.coefficient_table(spark)


@_command
def refresh_model(spark: SparkSession, table: str, model: str) -> DataFrame:
    """Retrain the linear rent model on a merged table and promote it if it outperforms the live model."""
    return linear_pricing.refresh_model(cleaning.read_clean_table(spark, table), model)


@_command
def search(
    spark: SparkSession, clean_table: str, model: str, id_columns: str = ""
) -> DataFrame:
    """Evaluate candidate rent models and save the best one with the results of all trials."""
    settings = cleaning.load_settings(spark, clean_table)
    _, trials = pricing.search(
        _read_ads_with_row_id(spark, clean_table, id_columns), model, cleaning=settings
    )
    return trials.drop("features").orderBy("position")


@_command
def cross_validate(
    spark: SparkSession, clean_table: str, output: str, id_columns: str = ""
) -> None:
    """Write an out-of-fold prediction for every priced ad, plus errors by fold and by segment."""
    ads = _read_ads_with_row_id(spark, clean_table, id_columns)
    write_table(
        pricing.error_report(ads, pricing.cross_validate(ads, output)),
        f"{output}/errors_by_segment",
    )


@_command
def explain(
    spark: SparkSession, model: str, clean_table: str, output: str, id_columns: str = ""
) -> DataFrame:
    """Write feature importances for the model saved by train or search."""
    importance = pricing.explain(
        pricing.RentModel.load(spark, model),
        _read_ads_with_row_id(spark, clean_table, id_columns),
    )
    return write_table(importance, output).where("is_overall").orderBy("position")


@_command
def predict(
    spark: SparkSession,
    model: str,
    raw: str,
    output: str,
    id_column: str = rental.HOLDOUT_ID,
) -> None:
    """Score raw ads with the model saved by train or search and write the predictions as CSV."""
    pricing.write_predictions(
        pricing.RentModel.load(spark, model), spark.read.parquet(raw), output, id_column
    )


@_command
def comparables(
    spark: SparkSession, events: str, price_index: str, output: str
) -> None:
    """Write each active ad with a rent estimated from its nearest neighbours with the same room count."""
    write_table(
        feed.comparable_prices(*map(spark.read.parquet, (events, price_index))), output
    )


@_command
def monthly_listings(
    spark: SparkSession,
    events: str,
    cells: str,
    price_index: str,
    table: str,
    months: str = "",
) -> None:
    """Build the listings table from the ad feed, for all months or selected ones such as 2021-03,2021-04."""
    selected_months = [
        date.fromisoformat(f"{month}-01") for month in months.split(",") if month
    ]
    feed.write_monthly_listings(
        *map(spark.read.parquet, (events, cells, price_index)), table, selected_months
    )


@_command
def current_ads(spark: SparkSession, events: str, folder: str) -> None:
    """Merge feed events added since the last run into the current ads table."""
    feed.CurrentAds(spark, folder).catch_up(spark.read.parquet(events))


@_command
def stream_clean(
    spark: SparkSession, landing: str, folder: str, settings: str = ""
) -> StreamJob:
    """Deduplicate and clean incoming ads, appending them to a clean table."""
    config = _load_cleaning_settings(spark, settings)
    cleaning.save_settings(spark, f"{folder}/table", config)
    return clean_arriving_ads(stream_table(spark, landing, LISTINGS), folder, config)


@_command
def stream_exports(spark: SparkSession, landing: str, folder: str) -> StreamJob:
    """Route incoming export lines to a raw table or to quarantine."""
    return ExportIngestJob(stream_table(spark, landing, EXPORT_LINES), folder)


@_command
def stream_quality(spark: SparkSession, landing: str, folder: str) -> StreamJob:
    """Count incoming ads with invalid values, per listing month."""
    return QualityMonitor(stream_table(spark, landing, LISTINGS), folder)


@_command
def stream_features(
    spark: SparkSession, landing: str, folder: str, parameters: str
) -> StreamJob:
    """Turn arriving ads into features with the parameters that build-features stored."""
    return scoring.build_preprocessing_job(
        stream_table(spark, landing, HOLDOUT_LISTINGS), folder, parameters
    )


@_command
def stream_prices(
    spark: SparkSession, landing: str, folder: str, model: str
) -> StreamJob:
    """Score incoming ads with the model saved by train-linear."""
    return scoring.build_scoring_job(
        stream_table(spark, landing, HOLDOUT_LISTINGS), folder, model
    )


@_command
def price_fences(spark: SparkSession, raw: str, year: int, output: str) -> DataFrame:
    """Write outlier bounds for one year's rents per zone and room count, for use by stream-alerts."""
    return scoring.write_price_fences(spark.read.parquet(raw), year, output)


@_command
def stream_alerts(
    spark: SparkSession, landing: str, folder: str, fences: str, year: int
) -> StreamJob:
    """Flag incoming ads from the given year whose rent falls outside the saved outlier bounds."""
    return scoring.build_price_alert_job(
        stream_table(spark, landing, LISTINGS), folder, fences, year
    )


@_command
def stream_weekly(spark: SparkSession, landing: str, folder: str) -> StreamJob:
    """Maintain the weekly volume and mean log rent per zone from incoming feed events."""
    return WeeklyPrices(stream_table(spark, landing, AD_EVENTS), folder)


@_command
def stream_active(spark: SparkSession, landing: str, folder: str) -> StreamJob:
    """Maintain the count and mean log rent of active ads per zone from incoming feed events."""
    return ActiveAds(stream_table(spark, landing, AD_EVENTS), folder)


@_command
def query(spark: SparkSession, name: str, data_dir: str, output: str = "") -> DataFrame:
    """Run a predefined query on a data directory, show the first rows, and optionally write the full result."""
    result = all_queries()[name](spark, data_dir)
    return write_table(result, output) if output else result


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per registered function and an option for each parameter after `spark`."""
    parser = argparse.ArgumentParser(
        prog="rentframe", description="Clean, analyse and price rental listings."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in _COMMANDS:
        summary = command.__doc__
        signature = inspect.signature(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for parameter in list(signature.parameters.values())[1:]:
            _add_option(subparser, parameter)
        if signature.return_annotation is StreamJob:
            subparser.add_argument(
                "--every",
                help='keep running with a batch at this interval, such as "1 minute"',
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and clean up its staging tables."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    trigger_interval = options.pop("every", None)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("rentframe").setLevel(logging.INFO)
    spark = build_session()
    with staging_scope(spark):
        result = command(spark, **options)
        if isinstance(result, StreamJob):
            result.start(trigger_interval).awaitTermination()
        elif result is not None:
            result.show(_PREVIEW_ROWS, truncate=40)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    if parameter.annotation is bool:
        parser.add_argument(flag, action="store_true")
    elif parameter.name == "name":
        parser.add_argument(
            flag, required=True, choices=list(all_queries()), metavar="NAME"
        )
    else:
        is_required = parameter.default is parameter.empty
        parser.add_argument(
            flag,
            type=parameter.annotation,
            required=is_required,
            default=parameter.default,
        )


def _load_cleaning_settings(spark: SparkSession, path: str) -> CleaningSettings:
    return load_document(spark, path, CleaningSettings) if path else rental.CLEANING


def _read_ads_with_row_id(
    spark: SparkSession, clean_table: str, id_columns: str
) -> DataFrame:
    names = [name for name in id_columns.split(",") if name]
    return cleaning.with_row_id(cleaning.read_clean_table(spark, clean_table), names)


def _export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read export lines from CSV files (fields matched by header) or a Parquet table (matched by position)."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return lines_by_header(CsvFiles(spark, path), EXPORT.names)
