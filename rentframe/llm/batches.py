"""Apply NumPy and Arrow functions to a text column in batches of a few megabytes."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rentframe.session import default_settings
from rentframe.sources.workspace import staged

Value = TypeVar("Value")

BATCH_BYTES = 2 << 20

# Sending a batch to a worker keeps several copies of it in off-heap memory. Spark's default is 64 MB.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(7 << 20)}


class BroadcastModel(Generic[Value]):
    """A fixed-size model, broadcast once. Each Python worker deserialises it once and caches it across tasks."""

    def __init__(self, spark: SparkSession, value: Value):
        self._broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Value:
        """This worker's cached copy of the model, deserialised on first access."""
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("pickled"))
        return cache["value"]


def doc_id() -> Column:
    """Return the document ID cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return the document text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def text_hash() -> Column:
    """Hash the text. With `doc_id`, this is the join key from results to input rows, even with duplicate IDs."""
    return F.xxhash64(F.col("text").cast("string")).alias("text_hash")


def split_batch(
    batch: pa.RecordBatch, column: str, size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into even chunks, each with at most `size` bytes of a string or binary column, plus one row."""
    if not batch.num_rows:
        return
    end_offsets = np.cumsum(
        pc.binary_length(batch[column]).to_numpy().astype(np.int64) + 1
    )
    num_chunks = -(-end_offsets[-1] // size)
    boundaries = np.searchsorted(
        end_offsets,
        np.arange(num_chunks + 1) * end_offsets[-1] // num_chunks,
        side="right",
    )
    for start, stop in pairwise(np.unique(boundaries)):
        yield batch.slice(start, stop - start)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema to Arrow. Driver-only, since it requires an active SparkSession."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    result_ddl: str,
    size: int = BATCH_BYTES,
) -> DataFrame:
    """Replace the non-null `text` column with the columns that `func` computes from it, declared in `result_ddl`."""
    passthrough_fields = [field for field in df.schema if field.name != "text"]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(result_ddl)])
    batch_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(batch, "text", size):
                yield pa.record_batch(
                    [*chunk.drop_columns("text").columns, *func(chunk["text"])],
                    schema=batch_schema,
                )
        # Python workers are reused and would otherwise hold their peak memory while other stages need it.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def stage_with_small_batches(df: DataFrame) -> DataFrame:
    """Materialise a Python transform over full texts with `staged`, sending small Arrow batches to the workers."""
    with default_settings(df.sparkSession, SMALL_ARROW_BATCH_CONF):
        return staged(df)
