"""Test report job outputs and the staging location of intermediate tables."""

from types import SimpleNamespace

import pytest

from rentframe.plans.analysis import Analysis
from rentframe.plans.features import write_features
from rentframe.plans.profile import write_profile_report
from rentframe.queries.inputs import materialize_clean_table
from rentframe.sources.tables import read_table, write_table
from rentframe.sources.workspace import new_shared_path, shared_folder, staged
from tests.support import assert_matches_reference_sql, collect_sorted_rows


def write_stale_table(spark, path):
    spark.range(3).write.parquet(str(path))


def test_profile_report_overwrites_output_tables(spark, awkward_data, tmp_path):
    write_stale_table(spark, tmp_path / "column_info")
    write_profile_report(
        read_table(spark, awkward_data, "listings").drop("row_id"), str(tmp_path)
    )
    for name in (
        "column_info",
        "duplicate_count",
        "describe_raw",
        "value_frequencies",
        "categorical_profile",
    ):
        assert_matches_reference_sql(
            spark.read.parquet(f"{tmp_path}/{name}"), awkward_data, name
        )


def test_analysis_report_overwrites_output_tables(spark, awkward_data, tmp_path):
    write_stale_table(spark, tmp_path / "geo_cells")
    report = (
        Analysis(materialize_clean_table(spark, awkward_data))
        .write_report(str(tmp_path))
        .collect()
    )
    assert len(report) == 11
    for name, _ in report:
        assert_matches_reference_sql(
            spark.read.parquet(f"{tmp_path}/{name}"), awkward_data, name
        )


def test_features_are_written_with_flag_counts(spark, awkward_data, tmp_path):
    features, _ = write_features(
        materialize_clean_table(spark, awkward_data), str(tmp_path)
    )
    counts = spark.read.parquet(f"{tmp_path}/flag_counts")
    assert collect_sorted_rows(counts) == collect_sorted_rows(
        features.groupBy("luxuryamenities").count()
    )


@pytest.mark.parametrize("write", [write_table])
def test_write_overwrites_existing_table_but_not_unrelated_files(
    spark, tmp_path, write
):
    notes = tmp_path / "notes.txt"
    notes.write_text("keep")
    write_stale_table(spark, tmp_path / "table")
    for wrong_path in (tmp_path, notes):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write(spark.range(1), str(wrong_path))
    assert notes.read_text() == "keep"
    assert collect_sorted_rows(write(spark.range(1), f"{tmp_path}/table")) == [(0,)]


def test_staging_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_shared_path(spark, "x").startswith(checkpoint_dir) and new_shared_path(
        spark, "x"
    ) != new_shared_path(spark, "x")
    assert all(checkpoint_dir in path for path in staged(spark.range(5)).inputFiles())


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
