"""Queries that ingest CSV exports and write tables as CSV."""

from pyspark.sql import DataFrame, SparkSession

from rentframe.plans.cleaning import write_clean_csv
from rentframe.plans.rental import ROW_ID
from rentframe.queries.inputs import clean_table, build_merged_table
from rentframe.sources.schemas import EXPORT
from rentframe.sources.tables import read_table, write_table
from rentframe.sources.workspace import new_shared_path


def clean_export_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the CSV export and write it as CSV, quarantining malformed lines."""
    output_dir = new_shared_path(spark, "clean_export")
    return write_clean_csv(
        read_table(spark, data_dir, "export_lines"),
        f"{output_dir}/clean",
        f"{output_dir}/quarantine",
    )


def merge_new_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean development set, then insert the ads from the export that are not already present."""
    return build_merged_table(spark, data_dir)
