"""Approximate nearest neighbour search by cosine similarity, using multiprobe p-stable LSH.

Each vector is indexed in one bucket per hash table, and buckets are partitioned into shards. A query is routed only
to the shards that hold a bucket it probes. Each shard merges the candidates from all tables and reranks them by exact
cosine similarity, then the per-shard top results are merged. An oversized bucket is split across several shards, all
of which are queried.

Inputs have the columns `vec_id` and `embedding`. A row is ignored if its id or vector is null, or if the vector is all
zeros, contains a null or non-finite value, or differs from the most common candidate length. An id identifies one
vector: if several rows share an id, at most one is returned.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentframe.llm.batches import BroadcastModel
from rentframe.llm.multiprobe import HashTables
from rentframe.llm.words import lengths_to_offsets, mix64, concat_ranges
from rentframe.operators.joins import Lookup, shuffle_partitions
from rentframe.sources.tables import create_small_table
from rentframe.sources.workspace import staged

logger = logging.getLogger(__name__)

_SCORE_SCHEMA = "query_id long, vec_id long, score double"
_ROWS_PER_BATCH = 512
_MIN_SLOT_WIDTH = 0.01
_SLOT_WIDTH_GROWTH = 1.07

# Only buckets holding at least this fraction of all rows are split, which bounds the number of split buckets.
_MIN_SPLIT_FRACTION = 1 / 65_536


@dataclass(frozen=True)
class IndexSettings:
    """LSH index parameters. The slot width is tuned to reach `recall` on a sample of at most `tuning_rows` rows."""

    tables: int = 12
    functions: int = 12
    probes: int = 192
    recall: float = 0.98
    tuning_rows: int = 400
    shard_bytes: int = 32 << 20
    seed: int = 0


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    settings: IndexSettings | None = None,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's approximate `k` nearest candidates, excluding its own id.

    Scores are exact cosine similarities, and ties are broken by the smaller id. A query that finds fewer than `k`
    candidates is retried with wider slots, so it returns fewer only if no more candidates exist.
    """
    settings = settings or IndexSettings()
    spark = candidates.sparkSession
    queries, candidates, dimensions = _filter_valid_vectors(queries, candidates)
    results = create_small_table(
        spark, [], "query_id long, rank int, vec_id long, score double"
    )
    if not (n_rows := candidates.count()):
        return results
    tables = HashTables.draw(
        dimensions, settings.tables, settings.functions, settings.probes, settings.seed
    )
    tables = _tune_slot_width(tables, candidates, k, settings)
    n_shards = max(
        math.ceil(8 * dimensions * settings.tables * n_rows / settings.shard_bytes),
        shuffle_partitions(spark),
    )
    sample_ids = [
        row.vec_id
        for row in candidates.select("vec_id").distinct().limit(k + 1).collect()
    ]
    n_expected = F.least(
        F.lit(k), len(sample_ids) - F.col("query_id").isin(sample_ids).cast("int")
    )
    while True:
        top_k = staged(
            _select_top_k(
                _search(
                    queries,
                    candidates,
                    _Index.plan(tables, candidates, n_rows, n_shards),
                    k,
                ),
                k,
            )
        )
        is_complete = F.max("rank").over(Window.partitionBy("query_id")) == n_expected
        results = results.unionByName(
            top_k.withColumn("full", is_complete).where("full").drop("full")
        )
        pending = queries.withColumn("query_id", F.col("vec_id")).where(n_expected > 0)
        queries = pending.join(
            top_k.where(F.col("rank") == n_expected), "query_id", "left_anti"
        ).drop("query_id")
        if queries.isEmpty():
            return results
        tables = replace(tables, width=4 * tables.width)


def measure_recall(
    results: DataFrame,
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    sample: int = 2000,
) -> float:
    """Return the recall@k of `results` against brute-force ground truth for at most `sample` queries."""
    queries, candidates, _ = _filter_valid_vectors(queries, candidates)
    truth = _brute_force_search(
        _sample_vectors(queries, sample, seed=0), candidates, k
    ).select("query_id", "vec_id")
    hits, total = (
        truth.join(results, ["query_id", "vec_id"], "left")
        .agg(F.count("rank"), F.count("*"))
        .first()
    )
    return hits / total if total else 1.0


@dataclass(frozen=True)
class _Vectors:
    """A batch of float64 vectors.

    Each is scaled by a power of two, which preserves cosine similarity and avoids overflow or underflow in the norm.
    """

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> Self:
        values = (
            pc.list_flatten(rows["embedding"])
            .to_numpy()
            .astype(float)
            .reshape(len(rows), -1 if len(rows) else 1)
        )
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        return cls(
            rows["vec_id"].to_numpy(),
            values,
            np.sqrt(np.einsum("ij,ij->i", values, values)),
        )

    def units(self) -> np.ndarray:
        return self.values / self.norms[:, None]


@dataclass(frozen=True)
class _Index:
    """A sharded LSH index layout: the hash tables, plus the sorted keys and shard counts of oversized buckets."""

    tables: HashTables
    shards: int
    split_keys: np.ndarray
    split_parts: np.ndarray

    @classmethod
    def plan(
        cls, tables: HashTables, candidates: DataFrame, n_rows: int, n_shards: int
    ) -> Self:
        def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(batches):
                yield pa.record_batch(
                    {"key": tables.keys(_Vectors.of(batch).units()).ravel()}
                )

        capacity = max(
            n_rows * len(tables.shifts) / n_shards / 2, n_rows * _MIN_SPLIT_FRACTION, 1
        )
        buckets = candidates.mapInArrow(compute_keys, "key long").groupBy("key")
        skewed = (
            buckets.agg(F.ceil(F.count("*") / capacity).alias("parts"))
            .where("parts > 1")
            .toArrow()
            .sort_by("key")
        )
        return cls(
            tables,
            n_shards,
            skewed["key"].to_numpy(),
            np.minimum(skewed["parts"].to_numpy(), n_shards),
        )

    def file(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        """Replicate each row once per hash table, adding its bucket key and shard."""
        vectors = _Vectors.of(rows)
        keys = self.tables.keys(vectors.units())
        row_idx = np.repeat(np.arange(len(rows)), keys.shape[1])
        keys = keys.ravel()
        salt = mix64(vectors.ids.view(np.uint64)).view(np.int64)[row_idx] % self._parts(
            keys
        )
        return (
            rows.take(row_idx)
            .append_column("shard", self._shard(keys, salt))
            .append_column("key", keys)
        )

    def route(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        """Replicate each query once per target shard, adding the keys to probe there, most likely first."""
        probes = (
            self.tables.probes(_Vectors.of(queries).units())
            .swapaxes(1, 2)
            .reshape(len(queries), -1)
        )
        n_parts = self._parts(probes.ravel())
        query_idx = np.repeat(np.arange(probes.size) // probes.shape[1], n_parts)
        keys = np.repeat(probes, n_parts)
        route_ids = query_idx * self.shards + self._shard(
            keys, concat_ranges(np.zeros_like(n_parts), n_parts)
        )
        unique_routes, key_counts = np.unique(route_ids, return_counts=True)
        key_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(key_counts), keys[np.argsort(route_ids, kind="stable")]
        )
        row_idx, shard_ids = np.divmod(unique_routes, self.shards)
        return (
            queries.take(row_idx)
            .append_column("shard", shard_ids)
            .append_column("keys", key_lists)
        )

    def _parts(self, keys: np.ndarray) -> np.ndarray:
        n_parts = np.ones(len(keys), np.int64)
        is_split = np.isin(keys, self.split_keys)
        n_parts[is_split] = self.split_parts[
            np.searchsorted(self.split_keys, keys[is_split])
        ]
        return n_parts

    def _shard(self, keys: np.ndarray, salt: np.ndarray) -> np.ndarray:
        return ((keys >> 16) + salt) % self.shards


def _filter_valid_vectors(
    queries: DataFrame, candidates: DataFrame
) -> tuple[DataFrame, DataFrame, int]:
    def filter_valid(df: DataFrame) -> DataFrame:
        element_type = (
            "float"
            if df.select("embedding").dtypes[0][1] == "array<float>"
            else "double"
        )
        return df.selectExpr(
            "bigint(vec_id) AS vec_id",
            f"CAST(embedding AS array<{element_type}>) AS embedding",
        ).where(
            "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
        )

    length_counts = (
        filter_valid(candidates).groupBy(F.size("embedding").alias("length")).count()
    )
    most_common = length_counts.orderBy(F.desc("count"), "length").first()
    dimensions = most_common.length if most_common else 0
    return (
        *(
            filter_valid(df).where(F.size("embedding") == dimensions)
            for df in (queries, candidates)
        ),
        dimensions,
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, _ROWS_PER_BATCH)
            for start in range(0, len(batch), _ROWS_PER_BATCH)
        )


def _sample_vectors(vectors: DataFrame, n_rows: int, seed: int) -> _Vectors:
    return _Vectors.of(
        vectors.orderBy(F.xxhash64(F.lit(seed), "vec_id"))
        .limit(n_rows)
        .toArrow()
        .sort_by("vec_id")
    )


def _tune_slot_width(
    tables: HashTables, candidates: DataFrame, k: int, settings: IndexSettings
) -> HashTables:
    """Return `tables` with the smallest slot width at which sampled rows reach the target recall on all candidates."""
    sample = _sample_vectors(candidates, settings.tuning_rows, settings.seed)
    pairs = Lookup(_brute_force_search(sample, candidates, k), ["vec_id"]).join(
        candidates, "inner"
    )
    pairs = pairs.dropDuplicates(["query_id", "vec_id"]).toArrow()
    if not len(pairs):
        return tables
    queries = sample.units()[np.searchsorted(sample.ids, pairs["query_id"].to_numpy())]
    neighbours = _Vectors.of(pairs).units()
    radius = np.quantile(np.linalg.norm(queries - neighbours, axis=1), settings.recall)
    tables = replace(tables, width=max(radius, _MIN_SLOT_WIDTH))
    while (recall := tables.finds(queries, neighbours).mean()) < settings.recall:
        tables = replace(tables, width=tables.width * _SLOT_WIDTH_GROWTH)
    logger.info(
        "Slots of width %.3f find %.1f%% of %d true neighbours",
        tables.width,
        100 * recall,
        len(pairs),
    )
    return tables


def _brute_force_search(sample: _Vectors, candidates: DataFrame, k: int) -> DataFrame:
    """Find the exact nearest neighbours of a bounded sample in a single scan, keeping a running top `k` per task."""
    broadcast_sample = BroadcastModel(candidates.sparkSession, sample)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids = broadcast_sample.value.ids[:, None]
        queries = broadcast_sample.value.units()
        ids = np.empty((len(queries), 0), np.int64)
        scores = np.empty((len(queries), 0))
        for rows in map(_Vectors.of, _split_batches(batches)):
            ids = np.hstack([ids, np.tile(rows.ids, (len(queries), 1))])
            # Round away floating-point error, since a matrix product can score identical vectors slightly differently.
            scores = np.hstack(
                [
                    scores,
                    np.where(
                        query_ids == rows.ids,
                        -np.inf,
                        (queries @ rows.units().T).round(12),
                    ),
                ]
            )
            top_k = np.lexsort((ids, -scores))[:, :k]
            ids = np.take_along_axis(ids, top_k, 1)
            scores = np.take_along_axis(scores, top_k, 1)
        row, col = np.nonzero(np.isfinite(scores))
        yield pa.record_batch(
            {
                "query_id": query_ids[row, 0],
                "vec_id": ids[row, col],
                "score": scores[row, col],
            }
        )

    return _select_top_k(candidates.mapInArrow(scan_partition, _SCORE_SCHEMA), k)


def _search(
    queries: DataFrame, candidates: DataFrame, index: _Index, k: int
) -> DataFrame:
    broadcast_index = BroadcastModel(candidates.sparkSession, index)

    def append_columns(
        df: DataFrame,
        func: Callable[[pa.RecordBatch], pa.RecordBatch],
        extra_schema: str,
    ) -> DataFrame:
        return df.mapInArrow(
            lambda batches: map(func, _split_batches(batches)),
            f"{df.schema.toDDL()}, {extra_schema}",
        )

    indexed = append_columns(
        candidates,
        lambda batch: broadcast_index.value.file(batch),
        "shard long, key long",
    )
    routed = append_columns(
        queries,
        lambda batch: broadcast_index.value.route(batch),
        "shard long, keys array<long>",
    )
    return (
        routed.groupBy("shard")
        .cogroup(indexed.groupBy("shard"))
        .applyInArrow(partial(_rerank, k=k), _SCORE_SCHEMA)
    )


def _rerank(visits: pa.Table, shard: pa.Table, *, k: int) -> pa.Table:
    """Return the top `k` rows by exact cosine similarity for each query in `visits`, from its buckets in this shard."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(visits) and len(shard):
        _, first_idx, entry_to_row = np.unique(
            shard["vec_id"].to_numpy(), return_index=True, return_inverse=True
        )
        key_order = np.argsort(shard["key"].to_numpy())
        keys = shard["key"].to_numpy()[key_order]
        entry_to_row = entry_to_row[key_order]
        queries = _Vectors.of(visits)
        rows = _Vectors.of(shard.take(first_idx))
        for query_id, vector, norm, probes in zip(
            queries.ids, queries.values, queries.norms, visits["keys"], strict=True
        ):
            start, stop = (
                np.searchsorted(keys, probes.values.to_numpy(), side)
                for side in ("left", "right")
            )
            row_idx = np.sort(
                entry_to_row[concat_ranges(start, stop - start)].astype(np.int32)
            )
            row_idx = row_idx[
                (np.diff(row_idx, prepend=-1) != 0) & (rows.ids[row_idx] != query_id)
            ]
            scores = np.einsum("ij,j->i", rows.values[row_idx], vector) / (
                rows.norms[row_idx] * norm
            )
            top_k = (
                np.flatnonzero(scores >= np.partition(scores, -k)[-k])
                if len(scores) > k
                else np.arange(len(scores))
            )
            top_k = top_k[np.argsort(-scores[top_k], kind="stable")[:k]]
            results.append(
                (np.full(len(top_k), query_id), rows.ids[row_idx[top_k]], scores[top_k])
            )
    return pa.table(
        list(map(np.concatenate, zip(*results, strict=True))),
        names=["query_id", "vec_id", "score"],
    )


def _select_top_k(scored: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        scored.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )
