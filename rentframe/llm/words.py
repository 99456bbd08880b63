"""Vectorised tokenisation and hashing for batches of texts.

Variable-length lists are stored as flat values plus offsets: list i is `values[offsets[i]:offsets[i + 1]]`.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

_SPACE, _LETTER, _MARK = range(3)
_BYTE_CLASSES = bytes(
    _SPACE if chr(byte) in string.whitespace else _LETTER for byte in range(256)
)
_BYTE_CLASSES_WITH_PUNCTUATION = bytes(
    _MARK if chr(byte) in string.punctuation else _BYTE_CLASSES[byte]
    for byte in range(256)
)

# UTF-8 lead byte and sequence length for U+0080 to U+00BF and U+2000 to U+2FFF: quotation marks, dashes and symbols.
_MULTIBYTE_PUNCTUATION_LENGTHS = {0xC2: 2, 0xE2: 3}

# The multipliers of the SplitMix64 finaliser, and the golden ratio in 64 bits.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch's tokens as `indices` into its `vocabulary` of distinct tokens, with per-text offsets in `bounds`."""

    vocabulary: pa.Array
    indices: np.ndarray
    bounds: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct token."""
        tokens = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def split_words(texts: pa.Array, split_marks: bool = False) -> TokenizedTexts:
    """Tokenise on ASCII whitespace. With `split_marks`, each run of punctuation becomes a separate token."""
    data, offsets = to_flat_bytes(texts)
    classes = np.frombuffer(
        bytearray(data).translate(
            _BYTE_CLASSES_WITH_PUNCTUATION if split_marks else _BYTE_CLASSES
        ),
        np.uint8,
    )
    if split_marks:
        for lead_byte, length in _MULTIBYTE_PUNCTUATION_LENGTHS.items():
            classes[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
                _MARK
            )
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = classes[boundaries[:-1]] != _SPACE
    tokens = from_flat_bytes(data, boundaries).filter(is_token).dictionary_encode()
    return TokenizedTexts(
        tokens.dictionary,
        tokens.indices.to_numpy(),
        np.searchsorted(boundaries[:-1][is_token], offsets),
    )


def to_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat bytes and offsets; the inverse of `to_flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def pad_lists(
    values: np.ndarray, offsets: np.ndarray, pad_value: int, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append `count` copies of `pad_value` to each list and return the new values and offsets."""
    return np.insert(
        values, np.repeat(offsets[1:], count), pad_value
    ), offsets + count * np.arange(len(offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser, so that any subset of the output bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def extend_hashes(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Return the hash of each sequence after appending one element."""
    return mix64(hashes * _GOLDEN_RATIO_64 + next_values)


def short_hashes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash `length` bytes (1 to 8) at each start offset."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    return mix64(uint64_windows[starts] << np.uint64(64 - 8 * length))


def hashes_to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to one of 2 ** `bits` buckets."""
    return (hashes >> np.uint64(64 - bits)).astype(np.int32)
