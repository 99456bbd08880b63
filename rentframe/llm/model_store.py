"""Versioned storage for fitted models, so that later batches are scored consistently and need no labels.

Each version stores settings as JSON, weights as NumPy arrays and optional thresholds as Parquet. Nothing is pickled,
so loading never executes code from the folder. A version is promoted only after it is fully written, and earlier
versions are retained.
"""

import io
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self, TypeVar

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from rentframe.sources import files
from rentframe.sources.documents import load_document, save_document
from rentframe.sources.versions import (
    live_version_path,
    promote_version,
    new_version_path,
)

Settings = TypeVar("Settings")


def store_model(
    spark: SparkSession,
    folder: str,
    settings: object,
    weights: Mapping[str, np.ndarray],
    thresholds: DataFrame | None = None,
) -> None:
    """Write a new model version to `folder` and promote it to live. `settings` must be a dataclass instance."""
    version_path = new_version_path(folder)
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **weights)
    save_document(spark, f"{version_path}/settings.json", settings)
    files.write_bytes(spark, f"{version_path}/weights.npz", buffer.getvalue())
    if thresholds is not None:
        thresholds.write.parquet(f"{version_path}/thresholds")
    promote_version(spark, version_path)


@dataclass(frozen=True)
class StoredModel:
    """A reader pinned to one model version, so reads stay consistent if another version is promoted concurrently."""

    spark: SparkSession
    version: str

    @classmethod
    def live_in(cls, spark: SparkSession, folder: str) -> Self:
        """Return the current live version in `folder`."""
        return cls(spark, live_version_path(spark, folder))

    def settings(self, settings_cls: type[Settings]) -> Settings:
        """Load the settings as an instance of the given dataclass."""
        return load_document(self.spark, f"{self.version}/settings.json", settings_cls)

    def weights(self) -> dict[str, np.ndarray]:
        """Load the weight arrays, keyed by name."""
        return dict(
            np.load(
                io.BytesIO(files.read_bytes(self.spark, f"{self.version}/weights.npz"))
            )
        )

    def thresholds(self) -> DataFrame:
        """Load the table of calibrated thresholds."""
        return self.spark.read.parquet(f"{self.version}/thresholds")
