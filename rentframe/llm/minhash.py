"""MinHash LSH banding over word n-grams, and exact Jaccard verification of candidate pairs."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rentframe.llm.words import (
    lengths_to_offsets,
    from_flat_bytes,
    extend_hashes,
    pad_lists,
    concat_ranges,
    split_words,
)

_NGRAMS_PER_PRODUCT = 4096


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Two texts are candidates if all `rows` MinHashes match in at least one of the `bands`."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, hashes: int) -> Self:
        """Choose a banding that reaches `recall` at `threshold` using at most `hashes` hash functions.

        Maximizes the rows per band to minimize false-positive candidates.
        """
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold is above 0 and at most 1, and the recall between 0 and 1"
            )
        for rows in range(hashes, 0, -1):
            for bands in range(1, hashes // rows + 1):
                if cls(bands, rows).recall_at(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{hashes} hashes can't give a recall of {recall} at a similarity of {threshold}"
        )

    def recall_at(self, similarity: float) -> float:
        """Return the probability that a pair with the given Jaccard similarity becomes a candidate."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def hashes(self, texts: pa.Array, n: int, seed: int) -> pa.ListArray:
        """Return a 64-bit hash for each band of each text."""
        ngrams, offsets = _ngram_hashes(texts, n)
        ngrams, permuted = (ngrams >> np.uint64(32)).astype(np.uint32), np.empty(
            len(ngrams), np.uint32
        )
        multipliers = (
            np.random.default_rng(seed).integers(
                1 << 32, size=(self.bands, self.rows), dtype=np.uint32
            )
            | 1
        )
        hashes = np.tile(np.arange(1, self.bands + 1, dtype=np.uint64), (len(texts), 1))
        for (band, _), multiplier in np.ndenumerate(multipliers):
            minhashes = np.minimum.reduceat(
                np.multiply(ngrams, multiplier, out=permuted), offsets[:-1]
            )
            hashes[:, band] = extend_hashes(hashes[:, band], minhashes)
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * self.bands, hashes.view(np.int64).ravel()
        )


def ngram_lists(texts: pa.Array, n: int) -> pa.ListArray:
    """Return a 64-bit hash for each n-gram of each text."""
    ngrams, offsets = _ngram_hashes(texts, n)
    return pa.ListArray.from_arrays(offsets, ngrams.view(np.int64))


def jaccard_similarities(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, n: int
) -> np.ndarray:
    """Compute the exact n-gram Jaccard similarity for each (`left`, `right`) pair of distinct indices into `texts`.

    N-grams are compared by their words, not by hash. Intersection sizes come from a matrix product over the n-grams
    that occur in multiple texts, so comparing a large cluster of near-duplicates costs little more than reading it.
    """
    words = split_words(pc.utf8_lower(texts))
    tokens, starts, offsets = _ngram_windows(words.indices + 1, words.bounds, n)
    windows = np.lib.stride_tricks.sliding_window_view(tokens, n)[starts]
    codes = (
        from_flat_bytes(windows, np.arange(len(windows) + 1) * n * windows.itemsize)
        .dictionary_encode()
        .indices
    )
    text_idx = np.repeat(np.arange(len(texts)), np.diff(offsets))
    ngram_ids, text_idx = np.divmod(
        np.sort(pc.unique(codes.to_numpy() * np.int64(len(texts)) + text_idx)),
        len(texts),
    )
    set_sizes = np.bincount(text_idx)
    is_shared = np.bincount(ngram_ids) > 1
    col_idx = (np.cumsum(is_shared) - 1)[ngram_ids][is_shared[ngram_ids]]
    text_idx = text_idx[is_shared[ngram_ids]]
    (left_rows, left_idx), (right_rows, right_idx) = (
        np.unique(side, return_inverse=True) for side in (left, right)
    )
    intersections = np.zeros(len(left))
    n_cols = is_shared.sum()
    for first_col in range(0, n_cols, _NGRAMS_PER_PRODUCT):
        start, stop = np.searchsorted(
            col_idx, [first_col, first_col + _NGRAMS_PER_PRODUCT]
        )
        incidence = np.zeros(
            (len(texts), min(n_cols - first_col, _NGRAMS_PER_PRODUCT)), np.float32
        )
        incidence[text_idx[start:stop], col_idx[start:stop] - first_col] = 1
        intersections += (incidence[left_rows] @ incidence[right_rows].T)[
            left_idx, right_idx
        ]
    return intersections / (set_sizes[left] + set_sizes[right] - intersections)


def _ngram_hashes(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.utf8_lower(texts))
    tokens, starts, offsets = _ngram_windows(
        words.vocabulary_hashes()[words.indices], words.bounds, n
    )
    ngrams = tokens[starts]
    for shift in range(1, n):
        ngrams = extend_hashes(ngrams, tokens[shift:][starts])
    return ngrams, offsets


def _ngram_windows(
    tokens: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the zero-padded tokens, the start index of each n-gram, and the per-text offsets into the n-grams.

    A text with fewer than `n` tokens yields a single n-gram.
    """
    ngram_counts = np.maximum(np.diff(offsets) - n + 1, 1)
    tokens, offsets = pad_lists(tokens, offsets, 0, n)
    return (
        tokens,
        concat_ranges(offsets[:-1], ngram_counts),
        lengths_to_offsets(ngram_counts),
    )
