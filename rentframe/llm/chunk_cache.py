"""A cache that encodes each distinct word once, for byte-level BPE tokenizers that split on `SPLIT_PATTERN`.

That pattern always starts a new match at punctuation after a letter, and at the last character of a non-trailing
whitespace run. Texts can therefore be split at those positions into chunks, typically a space and a word, that can
be encoded independently.
"""

import string
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rentframe.llm.words import from_flat_bytes, to_flat_bytes

# Matches contractions, words, numbers, punctuation and whitespace, as the public byte-level vocabularies split them.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_LISTS = pa.list_(pa.int32())

# Leading UTF-8 bytes of every character that may be treated as whitespace.
_POSSIBLE_WHITESPACE_BYTES = (
    string.whitespace.encode() + b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"
)
_NON_WHITESPACE_BYTES = bytes(
    byte for byte in range(256) if byte not in _POSSIBLE_WHITESPACE_BYTES
)

_CACHE_BYTES = 48 << 20
_CHUNKS_PER_CALL = 4096


class ChunkCache:
    """Encodes batches of texts, calling `encode_chunks` only for cache misses."""

    def __init__(
        self,
        encode_chunks: Callable[[list[str]], Sequence[Sequence[int]]],
        size: int = _CACHE_BYTES,
    ):
        self._encode_chunks = encode_chunks
        self._size = size
        self._chunks = pa.array([], pa.large_binary())
        self._ids = pa.array([], ID_LISTS)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, text_offsets = to_flat_bytes(texts)
        chunk_offsets = _find_chunk_boundaries(data, text_offsets)
        chunks = from_flat_bytes(data, chunk_offsets).dictionary_encode()
        ids = self._ids_of(chunks.dictionary).take(chunks.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(chunk_offsets, text_offsets)), ids.values
        )

    def _ids_of(self, chunks: pa.Array) -> pa.ListArray:
        """Return the token ids of the distinct `chunks`. If the cache is full, evict all other entries."""
        batch_indices = pc.index_in(self._chunks, value_set=chunks)
        if self._chunks.nbytes + self._ids.nbytes > self._size:
            self._chunks, self._ids = self._chunks.filter(
                batch_indices.is_valid()
            ), self._ids.filter(batch_indices.is_valid())
            batch_indices = batch_indices.drop_null()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()
        is_miss = cache_indices < 0
        misses = chunks.filter(is_miss)
        cache_indices[is_miss] = len(self._chunks) + np.arange(len(misses))
        strings = misses.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        batches = (
            strings[start : start + _CHUNKS_PER_CALL]
            for start in range(0, len(strings), _CHUNKS_PER_CALL)
        )
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *(pa.array(self._encode_chunks(batch), ID_LISTS) for batch in batches),
            ]
        )
        self._chunks = pa.concat_arrays([self._chunks, misses])
        return self._ids.take(cache_indices)


def _find_chunk_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = _is_in(data[:-1], string.whitespace.encode()) & _is_in(
        data[1:], _NON_WHITESPACE_BYTES
    )
    is_boundary[1:-1] |= _is_in(data[:-1], string.ascii_letters.encode()) & _is_in(
        data[1:], string.punctuation.encode()
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _is_in(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in byte_set for byte in range(256))), bool
    )
