"""Tests for the backoff automaton against a recursive reference implementation of the n-gram model."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentframe.llm.backoff_automaton import (
    END_TOKEN_ID,
    BackoffAutomaton,
    NGramTrie,
    Smoothing,
)
from rentframe.llm.language_model import score_texts
from rentframe.llm.queries import language_model_scores
from rentframe.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, SyntheticTextGenerator, create_documents_df
from tests.support import assert_same_rows, collect_sorted_rows


def brute_force_ngram_scores(rows, is_held_out, order, smoothing=Smoothing()):
    def extract_ngrams(text):
        tokens = [
            "",
            *re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()),
            "",
        ]
        return [
            tuple(tokens[max(end - order, 0) : end])
            for end in range(2, len(tokens) + 1)
        ]

    train_ngrams = [
        ngram
        for doc_id, text, *_ in rows
        if not is_held_out(doc_id)
        for ngram in extract_ngrams(text)
    ]
    counts = Counter(
        ngram[start:] for ngram in train_ngrams for start in range(len(ngram))
    )
    vocab_size = sum(len(ngram) == 1 for ngram in counts)

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + smoothing.additive) / (
                len(train_ngrams) + smoothing.additive * (vocab_size + 1)
            )
        prior = smoothing.prior * math.sqrt(counts[ngram[:-1]] or 1)
        return (counts[ngram] + prior * probability(ngram[1:])) / (
            counts[ngram[:-1]] + prior
        )

    def score_document(doc_id, ngrams):
        num_known = sum(counts[ngram[-1:]] > 0 for ngram in ngrams)
        scores = [
            sum(math.log10(probability(ngram[start:])) for ngram in ngrams)
            for start in (-1, 0)
        ]
        return (
            doc_id,
            is_held_out(doc_id),
            len(ngrams),
            num_known,
            len(train_ngrams),
            *scores,
        )

    return [score_document(doc_id, extract_ngrams(text)) for doc_id, text, *_ in rows]


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_across_block_boundaries(spark, order):
    generator = SyntheticTextGenerator()
    rows = [(i, generator.text(i % 90)) for i in range(200)] + EDGE_CASE_ROWS
    scores_df = score_texts(
        create_documents_df(spark, rows),
        F.col("doc_id") % 4 == 0,
        order,
        block_bytes=4000,
    )
    assert_same_rows(
        collect_sorted_rows(scores_df),
        brute_force_ngram_scores(
            rows, lambda doc_id: doc_id is not None and doc_id % 4 == 0, order
        ),
    )


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_with_multilevel_aggregation(spark, order):
    generator = SyntheticTextGenerator()
    rows = [(i, generator.text(i % 90)) for i in range(200)] + EDGE_CASE_ROWS
    scores_df = score_texts(
        create_documents_df(spark, rows),
        F.col("doc_id") % 4 == 0,
        order,
        block_bytes=4000,
        fan_in=3,
    )
    assert_same_rows(
        collect_sorted_rows(scores_df),
        brute_force_ngram_scores(
            rows, lambda doc_id: doc_id is not None and doc_id % 4 == 0, order
        ),
    )


def test_transition_probabilities_sum_to_one():
    train_tokens = np.append(np.random.default_rng(0).integers(0, 4, 60), END_TOKEN_ID)
    unknown_id = 4
    for history in (
        [END_TOKEN_ID],
        [END_TOKEN_ID, 1],
        [2, 3],
        [3, 3],
        [unknown_id, 1],
        [1, unknown_id],
    ):
        continuations = [
            [*history, token_id, END_TOKEN_ID] for token_id in range(unknown_id + 1)
        ]
        tokens = np.concatenate([train_tokens, *continuations])
        trie = NGramTrie(
            tokens,
            np.arange(len(tokens)) < len(train_tokens),
            np.arange(5, dtype=np.uint64),
            order=3,
        )
        log_probs = BackoffAutomaton(
            trie, trie.counts, len(train_tokens), 4, Smoothing(prior=1)
        ).traverse(tokens)
        assert (
            10 ** log_probs[len(train_tokens) :].reshape(5, -1)[:, -2]
        ).sum() == pytest.approx(1)


def test_all_tokens_are_unknown_without_training_data(spark):
    scores_df = score_texts(
        create_documents_df(spark, [(1, "ta ko")]), held_out=F.lit(True)
    )
    assert collect_sorted_rows(scores_df) == [(1, True, 3, 0, 0, 0.0, 0.0)]
    assert collect_sorted_rows(score_texts(create_documents_df(spark, []))) == []


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data):
    scores = language_model_scores(spark, data).collect()
    rows = read_table(spark, data, "documents").collect()
    assert_same_rows(
        scores,
        brute_force_ngram_scores(
            rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0, order=2
        ),
    )
    assert np.mean([row.score > row.base_score for row in scores if row.held_out]) > 0.9
