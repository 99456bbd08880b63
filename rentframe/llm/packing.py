"""Pack documents into fixed-length training windows with a configurable source mixture.

Each source is a token queue of shuffled documents. Deficit round-robin interleaves the queues into one stream,
which is split into windows. A document's position in the stream is derived from its token offset in its queue, so
tasks split their documents independently, and a large source is distributed across all tasks.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rentframe.llm.batches import (
    BroadcastModel,
    arrow_schema,
    doc_id,
    map_texts,
    split_batch,
    stage_with_small_batches,
    text_hash,
    sanitized_text,
)
from rentframe.llm.chunk_cache import ID_LISTS, ChunkCache
from rentframe.llm.groups import with_preceding_total
from rentframe.llm.round_robin import Schedule
from rentframe.llm.words import (
    lengths_to_offsets,
    from_flat_bytes,
    to_flat_bytes,
    pad_lists,
)
from rentframe.sources import files

_PIECE_SCHEMA = "doc_id long, source string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

# Without explicit shares, a source gets its own queue if it holds at least this fraction of all tokens.
_MIN_LARGE_SOURCE_FRACTION = 1 / 128


class DocumentTokenizer:
    """Wrapper around a `tokenizers` tokenizer that appends `end_id` to each document.

    Special token strings are encoded as ordinary text, so a document cannot inject a special token.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._definition = tokenizer_json
        self._end_id = end_id
        self.id_type = np.min_scalar_type(
            max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each text's token count and its token ids serialised as `id_type` bytes."""
        id_lists = self._encoder(texts)
        ids, offsets = pad_lists(
            id_lists.values.to_numpy().astype(self.id_type),
            id_lists.offsets.to_numpy(),
            self._end_id,
            1,
        )
        return np.diff(offsets), from_flat_bytes(ids, offsets * ids.itemsize)

    @cached_property
    def _encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """The batch encoding function, backed by `ChunkCache` if the tokenizer's pre-tokenisation is compatible."""
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode_texts(texts: list[str]) -> list[list[int]]:
            return [
                tokenizer.encode(text, add_special_tokens=False).ids for text in texts
            ]

        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        preserves_input = tokenizer.normalizer is None and all(
            token.special for token in added_tokens
        )
        if (
            preserves_input
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        ):
            return ChunkCache(encode_texts).encode
        return lambda texts: pa.array(encode_texts(texts.to_pylist()), ID_LISTS)


def load_tokenizer(spark: SparkSession, path: str, end_id: int) -> DocumentTokenizer:
    """Load a tokenizer from a JSON file on any file system that Spark supports."""
    return DocumentTokenizer(files.read_text(spark, path), end_id)


def pack_documents(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    window: int = 2048,
    shares: Mapping[str, float] | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return (doc_id, source, start, length, doc_tokens, sequence_id, offset, ids) for each packed document piece.

    `ids` are little-endian 32-bit integers. Every token belongs to exactly one piece, and every window but the last
    is full. A null or empty text encodes to just the end id. Rows are not deduplicated.

    `shares` sets each source's fraction of a window until the source is exhausted. All other sources, including
    null, share one queue with the remaining fraction, or at least one token per window. Without `shares`, each
    source gets its fraction of the corpus through to the last window; sources below 1/128 share one queue.
    """
    if window < 1 or not all(0 < share <= 1 for share in (shares or {}).values()):
        raise ValueError(
            "A window holds at least one token, and a share is above 0 and at most 1"
        )
    broadcast_tokenizer = BroadcastModel(docs.sparkSession, tokenizer)
    id_type = tokenizer.id_type
    texts = docs.select(
        doc_id(),
        F.col("source").cast("string").alias("source"),
        text_hash(),
        sanitized_text(),
    )
    tokenised_docs = map_texts(
        texts,
        lambda batch: broadcast_tokenizer.value.encode(batch),
        "doc_tokens long, ids binary",
    )
    encoded_docs = stage_with_small_batches(
        tokenised_docs.withColumn("serial", F.monotonically_increasing_id())
    )
    sources = sorted(shares) if shares else _find_large_sources(encoded_docs)
    queued_docs = encoded_docs.withColumn("queue", _queue_index(sources))
    tokens_by_queue = dict(queued_docs.groupBy("queue").sum("doc_tokens").collect())
    totals = [tokens_by_queue.get(queue, 0) for queue in range(len(sources) + 1)]
    weights = (
        [max(1 - math.fsum(shares.values()), 1 / window), *map(shares.get, sources)]
        if shares
        else totals
    )
    schedule = Schedule.plan(totals, weights, window)
    schema = arrow_schema(_PIECE_SCHEMA)

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in split_batch(batch, "ids"):
                yield pa.record_batch(
                    _build_piece_columns(sub_batch, schedule, id_type), schema=schema
                )

    order_columns = ["doc_id", "text_hash", "source"]
    docs_with_offsets = with_preceding_total(
        queued_docs,
        "queue",
        F.col("doc_tokens"),
        order_columns,
        spread_by="serial",
        seed=seed,
    )
    return docs_with_offsets.drop("serial").mapInArrow(split_into_pieces, _PIECE_SCHEMA)


def assemble_windows(pieces: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Group `pack_documents` pieces into one (sequence_id, n_tokens, starts, ids) row per window.

    `starts` holds the offset of each piece, and `ids` is padded to the window length.
    """
    concatenated_ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece.ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            F.col("pieces.offset").alias("starts"),
            F.rpad(
                concatenated_ids, 4 * window, F.lit(pad_id.to_bytes(4, "little"))
            ).alias("ids"),
        )
    )


def _find_large_sources(encoded_docs: DataFrame) -> list[str]:
    total_tokens = encoded_docs.agg(F.sum("doc_tokens")).first()[0] or 0
    source_sizes = (
        encoded_docs.dropna(subset=["source"])
        .groupBy("source")
        .agg(F.sum("doc_tokens").alias("tokens"))
    )
    return sorted(
        row.source
        for row in source_sizes.where(
            F.col("tokens") >= total_tokens * _MIN_LARGE_SOURCE_FRACTION
        ).collect()
    )


def _queue_index(sources: list[str]) -> Column:
    """Return the 1-based index of the row's source in `sources`, or 0 if it is not listed."""
    return F.zeroifnull(
        F.array_position(F.lit(sources).cast("array<string>"), F.col("source"))
    )


def _build_piece_columns(
    docs: pa.RecordBatch, schedule: Schedule, id_type: np.dtype
) -> list:
    """Build the `_PIECE_SCHEMA` columns. Pieces preserve the input token order, so the ids need no reordering."""
    lengths = docs["doc_tokens"].to_numpy()
    pieces = schedule.cut(docs["queue"].to_numpy(), docs["before"].to_numpy(), lengths)
    ids = to_flat_bytes(docs["ids"])[0].view(id_type).astype("<u4")
    return [
        docs["doc_id"].take(pieces.document),
        docs["source"].take(pieces.document),
        pieces.start,
        pieces.length,
        lengths[pieces.document],
        *np.divmod(pieces.position, schedule.window),
        from_flat_bytes(ids, 4 * lengths_to_offsets(pieces.length)),
    ]
