"""Versioned storage with a single live version, used for models.

Versions are immutable. Each is written to a new subdirectory and promoted by creating an empty marker file,
so a failure at any point leaves the previous live version intact. Only one writer at a time is supported.
"""

import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from rentframe.sources import files


def new_version_path(folder: str) -> str:
    """Generate a unique path for a new version."""
    return (
        f"{folder}/versions/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    )


def promote_version(spark: SparkSession, version_path: str) -> None:
    """Promote a fully written version to live. Pass an earlier version to roll back."""
    folder, _, name = version_path.rpartition("/versions/")
    markers = _list_markers(spark, folder)
    files.write_text(
        spark, f"{folder}/live/{markers[-1][0] + 1 if markers else 0}_{name}", ""
    )


def live_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the most recently promoted version."""
    if not (markers := _list_markers(spark, folder)):
        raise FileNotFoundError(f"No version in {folder} is live")
    return f"{folder}/versions/{markers[-1][1]}"


def _list_markers(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    parsed_names = (
        name.partition("_") for name in files.list_folder(spark, f"{folder}/live")
    )
    return sorted(
        (int(sequence), version)
        for sequence, _, version in parsed_names
        if sequence.isdigit()
    )
