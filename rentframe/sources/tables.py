"""Batch and streaming I/O for Parquet tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rentframe.sources import files

BYTES_PER_MICRO_BATCH = 64 << 30


def table_path(data_dir: str, name: str) -> str:
    """Return the table path `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir` using its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batch_bytes: int = BYTES_PER_MICRO_BATCH,
) -> DataFrame:
    """Read a Parquet file or landing directory as a stream, with about `batch_bytes` of input per micro-batch."""
    if files.is_file(spark, path):
        # The file source requires a directory or glob, so convert a single file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet and read it back. Overwrites an existing table but raises if `path` holds other files."""
    files.check_replaceable(df.sparkSession, path)
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns in `schema` from a table, or return an empty DataFrame if `path` does not exist."""
    if not files.exists(spark, path):
        return create_small_table(spark, [], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, e.g. of names or fitted parameters, via Arrow so reads need no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
