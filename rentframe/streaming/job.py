"""Streaming job base classes, idempotent sinks and deduplication helpers."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rentframe.session import default_settings
from rentframe.sources.tables import read_if_present

# State is unbounded without a watermark, so keep it on disk in RocksDB and checkpoint only each batch's changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for jobs that consume the `arrivals` stream and store their checkpoint and tables under `folder`.

    Restarting with the same folder resumes from the checkpoint.
    """

    def __init__(self, arrivals: DataFrame, folder: str):
        self.spark = arrivals.sparkSession
        self.arrivals = arrivals
        self.folder = folder

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Build the stream writer with the job's transformations and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as "1 minute", or with `availableNow` if none is given."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.writer()
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        # The query copies the session config on start, so the defaults are only needed for this call.
        with default_settings(self.spark, _STATE_DEFAULTS):
            return writer.start()

    def drain(self) -> DataFrame:
        """Process all available input and return the result."""
        query = self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()


class AppendJob(StreamJob):
    """Appends a stream to a Parquet table. Spark's file sink commits each row exactly once."""

    def writer(self) -> DataStreamWriter:
        return self.arrivals.writeStream.format("parquet").option(
            "path", f"{self.folder}/table"
        )

    def result(self) -> DataFrame:
        return read_if_present(self.spark, f"{self.folder}/table", self.arrivals.schema)


class ForeachBatchJob(StreamJob):
    """Applies `transform` to each micro-batch and appends the result to a Parquet table.

    Unlike a stream, a micro-batch can be scanned for hot keys, so `transform` may join tables of any size.
    """

    def __init__(
        self,
        arrivals: DataFrame,
        folder: str,
        transform: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(arrivals, folder)
        self._transform = transform

    def writer(self) -> DataStreamWriter:
        path = f"{self.folder}/table"
        return self.arrivals.writeStream.foreachBatch(
            lambda df, batch_id: append_batch(self._transform(df), path, batch_id)
        )

    def result(self) -> DataFrame:
        return read_if_present(
            self.spark, f"{self.folder}/table", self._transform(self.arrivals).schema
        )


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a micro-batch idempotently by writing it to its own partition, which a replay overwrites."""
    df.write.parquet(f"{path}/batch={batch_id}", mode="overwrite")


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    There is no watermark because a duplicate may arrive at any time; only the keys are stored in state.
    """
    return preaggregate_latest_per_key(stream, key).dropDuplicates([key])


def preaggregate_latest_per_key(
    stream: DataFrame, key: str, order: Sequence[str] = ()
) -> DataFrame:
    """Keep one row per key within each Arrow batch: the greatest by `order`, or the first if `order` is empty.

    A stateful operator shuffles all rows of a key to one task, and a streaming aggregation can't precede it. This
    map-side partial aggregation keeps a hot key from overloading that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = (
                batch.sort_by([(name, "descending") for name in order])
                if order
                else batch
            )
            positions = pa.table(
                {
                    "key": sorted_batch[key],
                    "position": pa.array(range(len(batch)), pa.int32()),
                }
            )
            first_positions = positions.group_by("key", use_threads=False).aggregate(
                [("position", "min")]
            )
            yield sorted_batch.take(first_positions["position_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema)
