"""Build the clean table from raw ads: as a full load, from a CSV export, or by incrementally merging an export."""

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentframe.functions.numbers import is_positive, total
from rentframe.operators.cleaning import CleaningSettings, build_audit, clean
from rentframe.operators.joins import IdBitmap, Lookup, BloomFilter
from rentframe.operators.repeats import (
    DUPLICATE_COUNT,
    deduplicate_with_counts,
    deduplicate,
    fingerprint,
    deduplicate_and_project,
)
from rentframe.plans.rental import CLEANING, PRICE, ROW_ID
from rentframe.sources import files
from rentframe.sources.csv_files import lines_by_header, parse_once, read_csv, write_csv
from rentframe.sources.csv_lines import (
    accepted_rows,
    line_counts,
    rejected_digest,
    rejected_lines,
)
from rentframe.sources.csv_records import CsvFiles
from rentframe.sources.documents import load_document, save_document
from rentframe.sources.schemas import EXPORT
from rentframe.sources.tables import create_small_table, write_table
from rentframe.sources.workspace import staged

logger = logging.getLogger(__name__)

FINGERPRINT = "raw_fingerprint"

# Partition column of a merged table. It records when each row was added.
_MERGE_COLUMN = "merge"
_MERGED_KEY = ("source", "source_id")

# Spark readers ignore files whose names start with an underscore.
_REPORT_FILE = "_cleaning_report.json"
_SETTINGS_FILE = "_cleaning_settings.json"


@dataclass(frozen=True)
class RuleCount:
    """The number of values in a column that a validation rule set to null."""

    rule: str
    column_name: str
    n_affected: int


@dataclass(frozen=True)
class CleaningReport:
    """Metrics for a cleaning job, which are logged and saved in the job's output folder."""

    n_written: int
    n_repeats: int
    nulled: tuple[RuleCount, ...]


def clean_ads(
    raw_ads: DataFrame,
    settings: CleaningSettings = CLEANING,
    id_column: str | None = ROW_ID,
    names: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate raw ads, then clean them. Ads that only become identical after cleaning are all kept.

    Pass the required clean columns as `names` to prune the others before the shuffle.
    """
    if names:
        return deduplicate_and_project(
            raw_ads, id_column, lambda ads: clean(ads, settings), names
        )
    return clean(deduplicate(raw_ads, id_column), settings)


def with_row_id(clean_ads: DataFrame, id_columns: Sequence[str] = ()) -> DataFrame:
    """Add a `row_id` for fold assignment by hashing `id_columns`. If none are given, keep any existing `row_id`.

    Otherwise, hash the source and source ID for a merged table, or the whole row for a table without IDs.
    """
    if not id_columns and ROW_ID in clean_ads.columns:
        return clean_ads
    default_columns = (
        _MERGED_KEY if set(_MERGED_KEY) <= set(clean_ads.columns) else clean_ads.columns
    )
    return clean_ads.withColumn(
        ROW_ID, F.xxhash64(fingerprint(clean_ads, id_columns or default_columns))
    )


def filter_priced(ads: DataFrame, *required_columns: str) -> DataFrame:
    """Return ads with a positive price and no missing values in `required_columns`."""
    return ads.where(is_positive(PRICE)).dropna(subset=[PRICE, *required_columns])


def write_clean_table(
    raw_ads: DataFrame,
    output_path: str,
    settings: CleaningSettings = CLEANING,
    id_column: str | None = ROW_ID,
) -> DataFrame:
    """Write `clean_ads` as Parquet with its report, overwriting existing output, and return the written table."""
    return _clean_and_report(
        deduplicate_with_counts(raw_ads, id_column), settings, write_table, output_path
    )


def write_clean_csv(
    lines: DataFrame,
    output_path: str,
    quarantine_path: str,
    settings: CleaningSettings = CLEANING,
) -> DataFrame:
    """Clean the lines of a CSV export, write them to a CSV folder with a report, and return the written rows.

    Each line is either skipped, quarantined, dropped as a duplicate or written. Existing output is overwritten.
    """
    deduplicated_ads = deduplicate_with_counts(
        read_export(lines, quarantine_path), "line_id"
    ).drop("line_id")
    return _clean_and_report(deduplicated_ads, settings, write_csv, output_path)


def read_report(spark: SparkSession, output_path: str) -> CleaningReport:
    """Load the report of the cleaning job that wrote to `output_path`."""
    return load_document(spark, f"{output_path}/{_REPORT_FILE}", CleaningReport)


def save_settings(spark: SparkSession, folder: str, settings: CleaningSettings) -> None:
    """Save the cleaning settings alongside a clean table or model so that new ads can be cleaned consistently."""
    save_document(spark, f"{folder}/{_SETTINGS_FILE}", settings)


def load_settings(
    spark: SparkSession, folder: str, default: CleaningSettings = CLEANING
) -> CleaningSettings:
    """Load the cleaning settings saved in `folder`, or return `default` if there are none."""
    path = f"{folder}/{_SETTINGS_FILE}"
    return (
        load_document(spark, path, CleaningSettings)
        if files.exists(spark, path)
        else default
    )


def read_clean_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read CSV files with the clean schema, matching columns by header. Only empty fields are read as null."""
    schema = clean(
        create_small_table(spark, [], EXPORT), load_settings(spark, folder)
    ).schema
    return read_csv(spark, folder, schema, missing=[""])


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a clean table stored as either Parquet or CSV."""
    is_csv = any(name.endswith(".csv") for name in files.list_folder(spark, path))
    return (
        read_clean_csv(spark, path)
        if is_csv
        else spark.read.parquet(path).drop(FINGERPRINT, _MERGE_COLUMN)
    )


def read_export(
    lines: DataFrame, quarantine_path: str, schema: StructType = EXPORT
) -> DataFrame:
    """Parse an export into typed ads, overwriting `quarantine_path` with the lines that don't match the schema."""
    parsed_lines, _ = _parse_export(lines, schema)
    write_table(rejected_lines(parsed_lines), quarantine_path)
    return accepted_rows(parsed_lines)


def read_csv_folder(
    spark: SparkSession, folder: str, schema: StructType, quarantine_path: str
) -> DataFrame:
    """Apply `read_export` to standard CSV files, matching columns by each file's own header."""
    return read_export(
        lines_by_header(CsvFiles(spark, folder), schema.names), quarantine_path, schema
    )


def merge_ads(
    raw_ads: DataFrame,
    id_column: str,
    source: str,
    table_path: str,
    settings: CleaningSettings = CLEANING,
) -> DataFrame:
    """Clean and append the ads that are not yet in the table at `table_path`, and return the full table.

    The merge is idempotent because each row stores the fingerprint of its raw values: rerunning after a failure at
    any point appends exactly the missing rows. Raises ValueError if the settings differ from the table's, or if a
    new ad has the same source and ID as an existing one.
    """
    spark = raw_ads.sparkSession
    ads = deduplicate(raw_ads, id_column).withColumnRenamed(id_column, "source_id")
    ads = ads.withColumn(FINGERPRINT, fingerprint(ads, EXPORT.names))
    if files.has_data_files(spark, table_path):
        if load_settings(spark, table_path, settings) != settings:
            raise ValueError(f"{table_path} was cleaned with other settings")
        ads = _filter_new_ads(staged(ads), spark.read.parquet(table_path), source)
    else:
        save_settings(spark, table_path, settings)
    cleaned_ads = clean(ads, settings).select(F.lit(source).alias("source"), "*")
    # Appending to a shared folder would also commit the files that a killed job left pending there.
    cleaned_ads.write.parquet(
        f"{table_path}/{_MERGE_COLUMN}={datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    )
    return (
        spark.read.schema(cleaned_ads.schema)
        .parquet(table_path)
        .drop(FINGERPRINT, _MERGE_COLUMN)
    )


def merge_export(
    lines: DataFrame,
    table_path: str,
    quarantine_path: str,
    source: str = "export",
    settings: CleaningSettings = CLEANING,
) -> DataFrame:
    """Apply `merge_ads` to the lines of a CSV export, using line IDs as source IDs.

    Rejected lines are written to a partition of `quarantine_path` keyed by their digest. This preserves the rejected
    lines of earlier exports and avoids duplicates when the same export is merged again.
    """
    parsed_lines, summary = _parse_export(
        lines, EXPORT, rejected_digest().alias("rejected_digest")
    )
    write_table(
        rejected_lines(parsed_lines),
        f"{quarantine_path}/export=x{summary.rejected_digest}",
    )
    return merge_ads(
        accepted_rows(parsed_lines), "line_id", source, table_path, settings
    )


def _parse_export(
    lines: DataFrame, schema: StructType, *aggregates: Column
) -> tuple[DataFrame, Row]:
    """Return the parsed lines and a row of line counts plus any extra `aggregates`, computed in the same scan."""
    parsed_lines = parse_once(lines, schema)
    summary = line_counts(parsed_lines, more=aggregates).first()
    logger.info("Export lines: %s", summary.asDict())
    return parsed_lines, summary


def _filter_new_ads(ads: DataFrame, existing_ads: DataFrame, source: str) -> DataFrame:
    """Return the ads not in `existing_ads`, prefiltering that table so that at most candidate matches are shuffled.

    If there are too many matches to broadcast, the new ads are identified by fingerprint and then selected by ID.
    """
    if FINGERPRINT not in existing_ads.columns:
        raise ValueError(
            "The table was not built by merging, so it can't tell which raw ads it holds"
        )
    incoming_keys = Lookup(ads.select(FINGERPRINT), [FINGERPRINT])
    existing_keys = existing_ads.select(FINGERPRINT)
    if not incoming_keys.is_small:
        existing_keys, _ = BloomFilter(
            incoming_keys.table, F.xxhash64(FINGERPRINT)
        ).split(existing_keys, F.xxhash64(FINGERPRINT))
    matched_keys = Lookup(incoming_keys.join(existing_keys, "left_semi"), [FINGERPRINT])
    if matched_keys.is_small or not IdBitmap.suits(ads, "source_id"):
        new_ads = matched_keys.join(ads, "left_anti")
    else:
        new_ads = IdBitmap(
            matched_keys.join(ads.select(FINGERPRINT, "source_id"), "left_anti"),
            "source_id",
        ).members(ads)
    same_source_ads = existing_ads.where(F.col("source") == source)
    if same_source_ads.isEmpty():
        return new_ads
    if (
        n_conflicts := Lookup(new_ads.select("source_id"), ["source_id"])
        .join(same_source_ads, "left_semi")
        .count()
    ):
        raise ValueError(
            f"{n_conflicts} new ads have ids that source {source!r} already uses: name another source"
        )
    return new_ads


def _clean_and_report(
    deduplicated_ads: DataFrame,
    settings: CleaningSettings,
    write_fn: Callable[[DataFrame, str], DataFrame],
    output_path: str,
) -> DataFrame:
    """Write the clean rows, report and settings. Metrics are observed during the write to avoid an extra pass."""
    audit = build_audit(deduplicated_ads, settings)
    observation = Observation()
    violation_counts = [
        F.count_if(is_invalid).alias(f"hits_{index}")
        for index, (_, is_invalid) in enumerate(audit.hits)
    ]
    observed_ads = audit.rows.observe(
        observation,
        F.count("*").alias("n_written"),
        total(F.col(DUPLICATE_COUNT) - 1).alias("n_repeats"),
        *violation_counts,
    )
    written_ads = write_fn(
        observed_ads.withColumns(audit.valid_values).drop(DUPLICATE_COUNT), output_path
    )
    metrics = observation.get
    rule_counts = [
        RuleCount(rule.name, rule.column, metrics[f"hits_{index}"])
        for index, (rule, _) in enumerate(audit.hits)
    ]
    report = CleaningReport(
        metrics["n_written"], metrics["n_repeats"], tuple(rule_counts)
    )
    save_document(
        deduplicated_ads.sparkSession, f"{output_path}/{_REPORT_FILE}", report
    )
    save_settings(deduplicated_ads.sparkSession, output_path, settings)
    logger.info("Cleaned into %s: %s", output_path, report)
    return written_ads
