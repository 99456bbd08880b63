"""An incrementally updated table backed by plain Parquet."""

import re
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentframe.operators.joins import Lookup
from rentframe.sources import files
from rentframe.sources.tables import create_small_table

# A part holds a single batch, a range of batches, or a snapshot of all batches through `last`.
_PART_NAME_PATTERN = re.compile(
    r"(?P<kind>changes|snapshot)_((?P<first>\d+)_to_)?(?P<last>\d+)"
)

# Compaction skips a part while its size exceeds this multiple of the total size of all newer parts.
_SIZE_RATIO = 2


class _Part(NamedTuple):
    last: int
    first: int
    path: str
    size: int


class BatchTable:
    """A table that merges all written batches with `combine`, such as a sum or the latest row per key.

    Each batch is written to its own directory and becomes visible only after Spark commits it, so writes are
    crash-safe and idempotent. Once `max_parts` parts of similar size accumulate, the next write compacts them.
    Compaction is size-tiered: a large part is rewritten only after a comparable amount of data has been added, so a
    batch's amortized cost is O(batch size * log(table size)). Superseded parts are no longer read. A writer deletes
    its own at its next compaction, which gives readers time to finish; those from earlier runs may be expired.

    If `combine` operates per key, pass `keys` to avoid shuffling the large base part on read.
    Only one writer at a time is supported. Reopen the table to see writes from another process.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        combine: Callable[[DataFrame], DataFrame],
        max_parts: int = 8,
        keys: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema.toNullable()
        self._combine = combine
        self._max_parts = max_parts
        self._keys = list(keys)
        self._written_here: set[str] = set()

    @property
    def next_batch(self) -> int:
        """The lowest valid ID for a new batch. IDs must increase but need not be consecutive."""
        return self._parts[-1].last + 1 if self._parts else 0

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch, skipping it if it is already committed."""
        if batch_id < self.next_batch:
            return
        num_retained = self._settled_parts()
        name = f"changes_{batch_id}"
        if len(self._parts) - num_retained < self._max_parts:
            num_retained = len(self._parts)
        else:
            self._delete_own_combined_parts()
            name = (
                f"changes_{self._parts[num_retained].first}_to_{batch_id}"
                if num_retained
                else f"snapshot_{batch_id}"
            )
            df = self._rows(self._parts[num_retained:]).unionByName(df)
        path = f"{self._folder}/{name}"
        self._combine(df).to(self._schema).write.parquet(path, mode="overwrite")
        if not files.exists(self._spark, f"{path}/_SUCCESS"):
            raise RuntimeError(
                "Batches are committed by _SUCCESS markers, which this session does not write."
            )
        self._written_here.add(path)
        self._parts[num_retained:] = [
            _Part(*_parse_batch_range(name), path, files.size(self._spark, path))
        ]

    def read(self) -> DataFrame:
        """Return the current state of the table."""
        if len(self._parts) <= 1:
            return self._rows(self._parts)
        if not (self._keys and self._settled_parts()):
            return self._combine(self._rows(self._parts)).to(self._schema)
        base_df = self._rows(self._parts[:1])
        delta_df = self._rows(self._parts[1:])
        changed_keys = Lookup(
            delta_df.select(self._keys).distinct(), self._keys, match_nulls=True
        )
        merged_df = self._combine(
            changed_keys.join(base_df, "left_semi").unionByName(delta_df)
        ).to(self._schema)
        return changed_keys.join(base_df, "left_anti").unionByName(merged_df)

    @cached_property
    def _parts(self) -> list[_Part]:
        """The committed parts not superseded by compaction, oldest first."""
        names = filter(
            _PART_NAME_PATTERN.fullmatch,
            files.list_committed_folders(self._spark, self._folder),
        )
        parts = []
        for name in sorted(names, key=_parse_batch_range, reverse=True):
            (last, first), path = _parse_batch_range(name), f"{self._folder}/{name}"
            if not parts or last < parts[0].first:
                parts.insert(0, _Part(last, first, path, files.size(self._spark, path)))
        return parts

    def _settled_parts(self) -> int:
        """Count the oldest parts that are too large to compact with newer ones."""
        sizes = [part.size for part in self._parts]
        return next(
            (
                i
                for i, size in enumerate(sizes)
                if size <= _SIZE_RATIO * sum(sizes[i + 1 :])
            ),
            len(sizes),
        )

    def _rows(self, parts: Sequence[_Part]) -> DataFrame:
        if not parts:
            return create_small_table(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *[part.path for part in parts]
        )

    def _delete_own_combined_parts(self) -> None:
        for path in self._written_here - {part.path for part in self._parts}:
            files.delete(self._spark, path)
            self._written_here.remove(path)


def running_totals(
    spark: SparkSession,
    folder: str,
    keys: Mapping[str, str],
    measures: Mapping[str, str],
) -> BatchTable:
    """Return a table that sums `measures` grouped by `keys`. Both map column names to SQL types."""

    def sum_measures(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *[
                F.sum(name).cast(sql_type).alias(name)
                for name, sql_type in measures.items()
            ]
        )

    schema = ", ".join(
        f"{name} {sql_type}" for name, sql_type in {**keys, **measures}.items()
    )
    return BatchTable(spark, folder, StructType.fromDDL(schema), sum_measures)


def _parse_batch_range(name: str) -> tuple[int, int]:
    """Parse a part name into its (last, first) batch IDs."""
    match = _PART_NAME_PATTERN.fullmatch(name)
    return int(match["last"]), (
        0 if match["kind"] == "snapshot" else int(match["first"] or match["last"])
    )
