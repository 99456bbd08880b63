"""Checkpointing, staging and caching of intermediate results that jobs reuse.

The shared working directory is set by `spark.checkpoint.dir` and is accessible to all executors, so its data
survives executor loss. Staged tables are deleted when their enclosing `staging_scope` exits,
or on application exit if there is no scope.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rentframe.sources import files
from rentframe.sources.tables import write_table

# A Spark local property, so that threads and streams started by a job inherit its staging scope.
_SCOPE_PROPERTY = "rentframe.stagingScope"

_setup_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory. It must be configured except in local mode, which defaults to a temp directory."""
    sc = spark.sparkContext
    with _setup_lock:
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors can reach."
                )
            shared_dir = tempfile.mkdtemp(prefix="rentframe-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_shared_path(spark: SparkSession, name: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{shared_folder(spark)}/rentframe/{name}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to truncate its lineage. Best for narrow tables that downstream steps read in full."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def staged(df: DataFrame) -> DataFrame:
    """Materialize `df` as a Parquet staging table. Best for wide tables whose readers benefit from column pruning."""
    return write_table(df, new_staging_path(df.sparkSession))


def stage_in_chunks(df: DataFrame, rows_per_task: int) -> DataFrame:
    """Like `staged`, but limit each read task to `rows_per_task` rows, without a shuffle.

    The result uses a separate session that copies the caller's config but reads at most one file per task.
    """
    spark = df.sparkSession
    path = new_staging_path(df.sparkSession)
    df.write.option("maxRecordsPerFile", rows_per_task).parquet(path)
    read_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - read_session.conf.getAll.items():
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            read_session.conf.set(key, value)
    read_session.conf.set(
        "spark.sql.files.openCostInBytes",
        read_session.conf.get("spark.sql.files.maxPartitionBytes"),
    )
    read_session.conf.unset("spark.sql.files.maxPartitionNum")
    return read_session.read.schema(df.schema).parquet(path)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables staged within the block on exit. DataFrames that outlive the block must not depend on them."""
    sc = spark.sparkContext
    staging_dir = new_staging_path(spark)
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    sc.setLocalProperty(_SCOPE_PROPERTY, staging_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)
        files.delete(spark, staging_dir)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def new_staging_path(spark: SparkSession) -> str:
    """Generate a unique staging path, deleted when the current scope exits or, without one, on application exit."""
    shared_folder(spark)
    scope = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    path = f"{scope or spark.sparkContext.getCheckpointDir()}/staged-{uuid.uuid4().hex}"
    if not scope:
        files.delete_on_exit(spark, path)
    return path
