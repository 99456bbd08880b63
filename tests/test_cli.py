"""End-to-end CLI tests that read and write files on disk."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rentframe.cli import build_parser, main
from rentframe.plans.analysis import read_report_summary
from rentframe.plans.feed import CurrentAds
from rentframe.plans.rental import CLEANING
from rentframe.sources.documents import to_json
from rentframe.sources.tables import read_table, table_path
from tests.support import assert_matches_reference_sql, values


def run_cli(command, **options):
    main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.fixture
def export_file(small_data, tmp_path):
    lines = pq.read_table(table_path(small_data, "export_lines"))["line"].to_pylist()
    path = tmp_path / "export.csv"
    path.write_text("\r\n".join(lines), encoding="utf-8-sig", newline="")
    return path


def test_pipeline_builds_features_and_predictions_from_raw_ads(
    spark, small_data, tmp_path
):
    clean_table = tmp_path / "clean"
    holdout = table_path(small_data, "holdout_listings")
    run_cli("clean", raw=table_path(small_data, "listings"), output=clean_table)
    run_cli("build-features", clean_table=clean_table, output=tmp_path / "features")
    run_cli(
        "prepare",
        raw=holdout,
        parameters=tmp_path / "features",
        output=tmp_path / "prepared",
    )
    assert_matches_reference_sql(
        spark.read.parquet(f"{tmp_path}/prepared"), small_data, "apply_preprocessing"
    )
    run_cli("train", clean_table=clean_table, model=tmp_path / "model")
    run_cli(
        "predict", model=tmp_path / "model", raw=holdout, output=tmp_path / "prices"
    )
    assert {
        path.read_text().splitlines()[0] for path in (tmp_path / "prices").glob("*.csv")
    } == {"id,predicted_price"}


def test_export_is_imported_profiled_and_merged_without_duplicates(
    spark, small_data, export_file, tmp_path
):
    raw_dir = tmp_path / "raw"
    table_dir = tmp_path / "table"
    run_cli(
        "import-export", export=export_file, output=raw_dir, quarantine=tmp_path / "bad"
    )
    run_cli("profile", raw=raw_dir, output=tmp_path / "profile")
    run_cli("merge-listings", raw=raw_dir, source="first", table=table_dir)
    run_cli(
        "merge-export",
        export=export_file,
        source="again",
        table=table_dir,
        quarantine=tmp_path / "bad",
    )
    n_distinct = (
        spark.read.parquet(f"{tmp_path}/profile/duplicate_count").first().n_distinct
    )
    assert (
        values(spark.read.parquet(str(table_dir)), "source") == ["first"] * n_distinct
    )


def test_merging_two_exports_from_same_source_preserves_quarantined_records(
    spark, export_file, tmp_path
):
    header, *lines = export_file.read_bytes().split(b"\r\n")
    for name, batch in (("a", lines[:100]), ("b", lines[100:]), ("b", lines[100:])):
        # The last line is intentionally malformed.
        export_file.write_bytes(
            b"\n".join([header, *batch, f"cut short in {name}".encode()])
        )
        run_cli(
            "merge-export",
            export=export_file,
            source="site",
            table=tmp_path / "table",
            quarantine=tmp_path / "bad",
        )
    ids = values(spark.read.parquet(f"{tmp_path}/table"), "source_id")
    assert len(set(ids)) == len(ids) > 250
    truncated_lines = [
        line
        for line in values(spark.read.parquet(f"{tmp_path}/bad"), "line")
        if line.startswith("cut")
    ]
    assert sorted(truncated_lines) == ["cut short in a", "cut short in b"]
    run_cli("train", clean_table=tmp_path / "table", model=tmp_path / "model")
    assert (
        0 < spark.read.parquet(f"{tmp_path}/model/validation").first().n < len(ids) / 3
    )


def test_analyse_reads_clean_csv_and_removes_staging_tables(
    spark, small_data, export_file, tmp_path
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    staged_before = set(checkpoint_dir.glob("*/staged-*"))
    run_cli(
        "clean-export",
        export=export_file,
        output=tmp_path / "clean",
        quarantine=tmp_path / "bad",
    )
    run_cli("analyse", clean_table=tmp_path / "clean", output=tmp_path / "report")
    assert_matches_reference_sql(
        read_report_summary(spark, f"{tmp_path}/report"),
        small_data,
        "analyse_clean_csv",
    )
    assert set(checkpoint_dir.glob("*/staged-*")) == staged_before


def test_feed_commands_write_expected_tables(spark, small_data, tmp_path):
    events, cells, price_index = (
        table_path(small_data, name)
        for name in ("ad_events", "grid_cells", "price_index")
    )
    run_cli(
        "monthly-listings",
        events=events,
        cells=cells,
        price_index=price_index,
        table=tmp_path / "m",
        months="2021-03",
    )
    assert [path.name for path in (tmp_path / "m").glob("listing_month=*")] == [
        "listing_month=2021-03-01"
    ]
    run_cli("current-ads", events=events, folder=tmp_path / "ads")
    assert_matches_reference_sql(
        CurrentAds(spark, f"{tmp_path}/ads").read(), small_data, "upsert_current_ads"
    )


def test_stream_processes_available_input_and_stops(spark, small_data, tmp_path):
    run_cli("stream-clean", landing=table_path(small_data, "listings"), folder=tmp_path)
    assert_matches_reference_sql(
        spark.read.parquet(f"{tmp_path}/table"), small_data, "stream_clean_listings"
    )


def test_query_prints_and_writes_results(spark, small_data, tmp_path, capsys):
    run_cli("query", name="table_shape", data_dir=small_data, output=tmp_path)
    assert "holdout_listings" in capsys.readouterr().out
    assert_matches_reference_sql(
        spark.read.parquet(str(tmp_path)), small_data, "table_shape"
    )


def test_help_lists_commands_and_unknown_query_is_rejected(capsys):
    assert "clean-export" in build_parser().format_help()
    with pytest.raises(SystemExit):
        run_cli("query", name="nothing", data_dir="anywhere")
    assert "clean_listings" in capsys.readouterr().err
