"""Linear-time byte-level BPE, implemented by backtracking over the matches of an Aho-Corasick automaton.

Two tokens are compatible if applying BPE merges to their concatenated bytes yields the same two tokens. Exactly one
tokenization of a piece of text has only compatible adjacent tokens, and it is the one that standard BPE produces.
The encoder searches for that tokenization: it tries the longest match first and backtracks if none is compatible.

Bytes are represented as Latin-1 characters because the automaton operates on strings.
"""

import base64
from collections.abc import Iterator, Mapping
from functools import cached_property
from itertools import pairwise
from typing import Self

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from rentframe.llm.batches import BroadcastModel, doc_id, map_texts, sanitized_text
from rentframe.llm.chunk_cache import SPLIT_PATTERN, ChunkCache
from rentframe.sources import files

_PAIR_CACHE_SIZE = 1 << 19
_TEXTS_PER_DECODE = 512


class BytePairCodec:
    """BPE encoder and decoder for a vocabulary in which each token's id is also its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary has a token for every byte")
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._size = max(ranks.values()) + 1
        self._compatible: dict[int, bool] = {}

    @classmethod
    def parse(cls, content: str) -> Self:
        """Parse the content of a rank file, which has one Base64-encoded token and its rank per line."""
        lines = filter(None, map(str.split, content.splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Special tokens are treated as ordinary text."""
        return self._cache.encode(texts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if the list is null or has a null or unknown id."""
        flat_ids = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, self._size)),
            flat_ids,
            None,
        )
        offsets = pa.concat_arrays(
            [
                pa.array([0], pa.int32()),
                pc.cumulative_sum(ids.value_lengths().fill_null(0)),
            ]
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self._bytes.take(valid_ids), mask=ids.is_null()
            ),
            b"",
        )

    def encode_piece(self, piece: str) -> list[int]:
        """Return the token ids for one match of the split pattern, given as a Latin-1 string.

        Only one compatible token sequence ends at any position, so a failed match is never retried.
        """
        if (exact_match := self._ranks.get(piece)) is not None:
            return [exact_match]
        candidates: list[list[int]] = [[] for _ in piece]
        for end_index, (token, distance_to_start) in self._automaton.iter(piece):
            candidates[end_index - distance_to_start].append(token)
        token_strings = self._spellings
        get_cached = self._compatible.get
        vocab_size = self._size
        tokens, position, end = [], 0, len(piece)
        while position < end:
            if not candidates[position]:
                position -= len(token_strings[tokens.pop()])
                continue
            token = candidates[position].pop()
            is_compatible = not tokens or get_cached(tokens[-1] * vocab_size + token)
            if is_compatible or (
                is_compatible is None and self._test_pair(tokens[-1], token)
            ):
                tokens.append(token)
                position += len(token_strings[token])
        return tokens

    def _test_pair(self, left: int, right: int) -> bool:
        """Check whether two tokens are compatible and cache the result."""
        pair = [self._spellings[left], self._spellings[right]]
        parts = list("".join(pair))
        while len(parts) > 1:
            ranks = [
                self._ranks.get(first + second, self._size)
                for first, second in pairwise(parts)
            ]
            if (min_rank := min(ranks)) == self._size:
                break
            merge_index = ranks.index(min_rank)
            parts[merge_index : merge_index + 2] = [self._spellings[min_rank]]
        if len(self._compatible) >= _PAIR_CACHE_SIZE:
            self._compatible.clear()
        self._compatible[left * self._size + right] = parts == pair
        return parts == pair

    def _encode_chunks(self, chunks: list[str]) -> list[list[int]]:
        encode = self.encode_piece
        return [
            [
                token
                for piece, _ in pieces
                for token in encode(piece.encode().decode("latin-1"))
            ]
            for pieces in map(self._splitter.pre_tokenize_str, chunks)
        ]

    @cached_property
    def _splitter(self) -> Split:
        """The pre-tokenizer. Regex engines vary in Unicode version; this one matches tiktoken's letters and digits."""
        return Split(Regex(SPLIT_PATTERN), "isolated")

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            automaton.add_word(token, (rank, len(token) - 1))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _spellings(self) -> list[str | None]:
        tokens_by_rank = {rank: token for token, rank in self._ranks.items()}
        return [tokens_by_rank.get(rank) for rank in range(self._size)]

    @cached_property
    def _bytes(self) -> pa.Array:
        return pa.array(
            [
                None if text is None else text.encode("latin-1")
                for text in self._spellings
            ],
            pa.binary(),
        )

    @cached_property
    def _cache(self) -> ChunkCache:
        return ChunkCache(self._encode_chunks)


def load_codec(spark: SparkSession, path: str) -> BytePairCodec:
    """Load a `.tiktoken` rank file from any file system accessible to Spark."""
    return BytePairCodec.parse(files.read_text(spark, path))


def encode_texts(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenize each row into (doc_id, ids) without a shuffle. Null or empty text yields an empty array."""
    broadcast = BroadcastModel(docs.sparkSession, codec)
    return map_texts(
        docs.select(doc_id(), sanitized_text()),
        lambda texts: [broadcast.value.encode(texts)],
        "ids array<int>",
    )


def decode_ids(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode (doc_id, ids) rows into (doc_id, decoded). `decoded` is null if any token id is null or unknown."""
    broadcast = BroadcastModel(encoded.sparkSession, codec)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pa.table(batch).to_batches(_TEXTS_PER_DECODE):
                yield pa.record_batch(
                    {
                        "doc_id": part["doc_id"],
                        "decoded": broadcast.value.decode(part["ids"]),
                    }
                )

    return encoded.select(doc_id(), F.col("ids").cast("array<int>")).mapInArrow(
        decode, "doc_id long, decoded binary"
    )


def round_trip(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode as in `encode_texts` and decode the result in the same pass, returning (doc_id, ids, decoded)."""
    broadcast = BroadcastModel(docs.sparkSession, codec)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = broadcast.value.encode(texts)
        return [ids, broadcast.value.decode(ids)]

    return map_texts(
        docs.select(doc_id(), sanitized_text()),
        encode_and_decode,
        "ids array<int>, decoded binary",
    )
