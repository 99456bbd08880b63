"""Score texts with an n-gram language model trained on the corpus itself, at any scale.

The model is never pruned, collected or broadcast. Texts are tokenized into blocks of about a million tokens. Each
block hash-partitions its distinct n-grams and their local counts across owner tasks, which return the global counts.
The block then builds the part of the backoff automaton that is reachable from its texts. Each task holds about one
block of data, regardless of n-gram skew or corpus size; see `count_exchange`.

N-grams are identified by 64-bit hashes. With a trillion distinct n-grams, about one in 20 million collides with
another and shares its count.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from rentframe.llm.backoff_automaton import (
    END_TOKEN_ID,
    BackoffAutomaton,
    NGramTrie,
    Smoothing,
)
from rentframe.llm.batches import doc_id, split_batch, sanitized_text
from rentframe.llm.count_exchange import (
    REQUEST_SCHEMA,
    build_requests,
    unpack_response_counts,
    exchange_counts,
    compress_uints,
    steps,
    decompress_uints,
)
from rentframe.llm.words import list_sums, pad_lists, split_words
from rentframe.operators.joins import shuffle_partitions
from rentframe.sources.workspace import staged

_BLOCK_SCHEMA = (
    "doc_ids array<long>, held_out array<boolean>, tokens binary, word_hashes binary"
)
_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"

# Unigrams are counted separately from higher-order n-grams because the model needs the vocabulary size.
_WORDS, _LONGER = range(2)

_OWNERS_PER_TASK = 4


def score_texts(
    docs: DataFrame,
    held_out: Column | None = None,
    order: int = 2,
    smoothing: Smoothing | None = None,
    block_bytes: int = 8 << 20,
    fan_in: int = 4096,
) -> DataFrame:
    """Return (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for each row.

    The model is trained on all rows where `held_out` is not true, including duplicates. Texts are ASCII-lowercased,
    split on ASCII whitespace and terminated with an end token, so a null or empty text has only the end token.
    `score` is the text's log10 probability under the model of the given `order`, and `base_score` is its log10
    probability under the unigram model. With no training data, all tokens are out of vocabulary and both scores are 0.

    Scores do not depend on `block_bytes` or on `fan_in`, the number of blocks whose counts one task aggregates.
    """
    if order < 1 or fan_in < 2:
        raise ValueError("A model's order is at least 1, and the fan-in at least 2")
    is_held_out = F.coalesce(F.lit(held_out), F.lit(False)).alias("held_out")
    blocks = staged(
        docs.select(doc_id(), is_held_out, sanitized_text())
        .mapInArrow(partial(_build_blocks, size=block_bytes), _BLOCK_SCHEMA)
        .withColumn("block", F.monotonically_increasing_id())
    )
    n_blocks = blocks.count()
    n_orders = max(order - 1, 1)
    owners = min(
        max(
            n_blocks * n_orders,
            _OWNERS_PER_TASK * shuffle_partitions(docs.sparkSession),
        ),
        fan_in * n_orders,
    )
    totals = exchange_counts(
        blocks.mapInArrow(
            partial(_build_count_requests, order=order, owners=owners), REQUEST_SCHEMA
        ),
        n_blocks,
        owners,
        fan_in,
    )
    n_tokens, vocab_size = totals.census.where(F.col("kind") == _WORDS).drop(
        "kind"
    ).first() or (0, 0)
    model = _Model(order, n_tokens, vocab_size, smoothing or Smoothing())
    responses_by_block = totals.answers.groupBy("sender")
    return (
        blocks.groupBy("block")
        .cogroup(responses_by_block)
        .applyInArrow(
            lambda block, responses: model.score(block, responses), _SCORE_SCHEMA
        )
    )


@dataclass(frozen=True)
class _Block:
    """A batch of complete texts, encoded as one flat array of indices into a block-local vocabulary."""

    tokens: np.ndarray
    word_hashes: np.ndarray
    bounds: np.ndarray
    held_out: np.ndarray

    @classmethod
    def read(cls, rows: pa.RecordBatch | pa.Table, row_idx: int) -> Self:
        tokens = decompress_uints(rows["tokens"][row_idx]).astype(np.int32)
        offsets = np.append(0, np.flatnonzero(tokens == END_TOKEN_ID) + 1)
        held_out = rows["held_out"][row_idx].values.to_numpy(zero_copy_only=False)
        return cls(
            tokens,
            np.cumsum(decompress_uints(rows["word_hashes"][row_idx])),
            offsets,
            held_out,
        )

    def ngrams(self, order: int) -> NGramTrie:
        return NGramTrie(
            self.tokens,
            np.repeat(~self.held_out, np.diff(self.bounds)),
            self.word_hashes,
            order,
        )


@dataclass(frozen=True)
class _Model:
    """The global model parameters that each block needs in addition to the counts of its own n-grams."""

    order: int
    tokens: int
    words: int
    smoothing: Smoothing

    def score(self, block_table: pa.Table, responses: pa.Table) -> pa.Table:
        block = _Block.read(block_table, 0)
        trie = block.ngrams(self.order)
        counts = np.zeros(len(trie.hashes), np.int64)
        counts[np.concatenate(list(_sort_nodes_by_hash(trie).values()))] = (
            unpack_response_counts(responses)
        )
        log_probs = BackoffAutomaton(
            trie, counts, self.tokens, self.words, self.smoothing
        ).traverse(block.tokens)
        word_counts = counts[trie.levels[0]]
        word_log_probs = np.log10(
            self.smoothing.word_probabilities(word_counts, self.tokens, self.words)
        )
        return pa.table(
            {
                "doc_id": block_table["doc_ids"][0].values,
                "held_out": block.held_out,
                "n_tokens": np.diff(block.bounds),
                "n_known": list_sums((word_counts > 0)[block.tokens], block.bounds),
                "train_tokens": np.full(len(block.held_out), self.tokens),
                "base_score": list_sums(word_log_probs[block.tokens], block.bounds),
                "score": list_sums(log_probs, block.bounds),
            }
        )


def _build_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize texts into compressed blocks.

    The vocabulary is sorted by descending frequency, then by hash, so that both token ids and hashes compress well.
    """
    for batch in batches:
        for chunk in split_batch(batch, "text", size):
            words = split_words(pc.ascii_lower(chunk["text"]))
            hashes = words.vocabulary_hashes()
            vocab_order = np.lexsort(
                (hashes, -np.bincount(words.indices, minlength=len(hashes)))
            )
            tokens, _ = pad_lists(
                (np.argsort(vocab_order) + 1)[words.indices],
                words.bounds,
                END_TOKEN_ID,
                1,
            )
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(chunk)], chunk["doc_id"]
                    ),
                    "held_out": pa.ListArray.from_arrays(
                        [0, len(chunk)], chunk["held_out"]
                    ),
                    "tokens": [compress_uints(tokens)],
                    "word_hashes": [
                        compress_uints(
                            steps(
                                np.insert(
                                    hashes[vocab_order],
                                    END_TOKEN_ID,
                                    xxh3_64_intdigest(b""),
                                )
                            )
                        )
                    ],
                }
            )


def _sort_nodes_by_hash(trie: NGramTrie) -> dict[int, np.ndarray]:
    """Return the trie node indices for each n-gram kind, sorted by hash."""
    slices_by_kind = {_WORDS: trie.levels[0], _LONGER: slice(trie.levels[0].stop, None)}
    return {
        kind: nodes.start + np.argsort(trie.hashes[nodes])
        for kind, nodes in slices_by_kind.items()
    }


def _build_count_requests(
    batches: Iterator[pa.RecordBatch], order: int, owners: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx, block_id in enumerate(batch["block"].to_pylist()):
            trie = _Block.read(batch, row_idx).ngrams(order)
            for kind, nodes in _sort_nodes_by_hash(trie).items():
                if len(nodes):
                    yield pa.RecordBatch.from_pylist(
                        build_requests(
                            block_id,
                            kind,
                            trie.hashes[nodes],
                            trie.counts[nodes],
                            owners,
                        )
                    )
