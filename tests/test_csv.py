"""Tests for CSV lines and directories. Malformed lines and edge-case strings are synthetic."""

import csv
import io
import random

import pytest

from rentframe.operators.cleaning import CleaningSettings
from rentframe.plans.cleaning import merge_ads, merge_export, write_clean_csv
from rentframe.sources.tables import read_table, create_small_table
from tests.support import assert_matches_reference_sql, values

SPECIAL_CHARS = [
    '"',
    ",",
    "\\",
    " ",
    "\t",
    "#",
    "'",
    "\0",
    "a",
    "é",
    "\N{HOUSE BUILDING}",
    "\N{LINE SEPARATOR}",
]


def create_lines_df(spark, *lines):
    rows = [(line_id, "f.csv", line) for line_id, line in enumerate(lines)]
    return create_small_table(
        spark, rows, "line_id bigint, file_name string, line string"
    )


def generate_random_strings(tokens, count):
    rng = random.Random(7)
    return ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(count)]


def test_merge_is_resumable_and_idempotent(spark, awkward_data, tmp_path):
    table_dir = f"{tmp_path}/table"
    quarantine_dir = f"{tmp_path}/quarantine"
    lines = read_table(spark, awkward_data, "export_lines")
    merge_ads(
        read_table(spark, awkward_data, "listings"), "row_id", "listings", table_dir
    )
    for batch_df in (lines.where("line_id < 60"), lines, lines):
        merged = merge_export(batch_df, table_dir, quarantine_dir)
    assert_matches_reference_sql(merged, awkward_data, "merge_new_export")


def test_uncommitted_files_from_interrupted_merge_are_ignored(
    spark, awkward_data, tmp_path
):
    table_dir = tmp_path / "table"
    lines = read_table(spark, awkward_data, "export_lines")
    merge_ads(
        read_table(spark, awkward_data, "listings"),
        "row_id",
        "listings",
        str(table_dir),
    )
    committed_files = set(table_dir.rglob("part-*"))
    merge_export(lines, str(table_dir), f"{tmp_path}/quarantine")
    # Move the new files to _temporary to simulate a failure between task commit and job commit.
    for path in set(table_dir.rglob("part-*")) - committed_files:
        task_dir = path.parent / "_temporary" / "0" / "task_0"
        task_dir.mkdir(parents=True, exist_ok=True)
        path.rename(task_dir / path.name)
    assert_matches_reference_sql(
        merge_export(lines, str(table_dir), f"{tmp_path}/quarantine"),
        awkward_data,
        "merge_new_export",
    )


def test_merge_rejects_target_table_without_fingerprints(spark, small_data, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/table")
    with pytest.raises(ValueError, match="not built by merging"):
        merge_ads(
            read_table(spark, small_data, "listings"),
            "row_id",
            "listings",
            f"{tmp_path}/table",
        )


def test_merge_rejects_id_collisions_and_mismatched_settings(
    spark, awkward_data, tmp_path
):
    raw_df = read_table(spark, awkward_data, "listings")
    merge_ads(raw_df, "row_id", "listings", str(tmp_path))
    with pytest.raises(ValueError, match="name another source"):
        merge_ads(
            raw_df.withColumn("year", raw_df.year + 9),
            "row_id",
            "listings",
            str(tmp_path),
        )
    with pytest.raises(ValueError, match="other settings"):
        merge_ads(raw_df, "row_id", "more", str(tmp_path), CleaningSettings())
