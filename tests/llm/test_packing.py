"""Tests that sequence packing matches a sequential deficit round-robin and preserves each document's token IDs."""

import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import count

import numpy as np
import pytest
from tokenizers import Tokenizer

from rentframe.llm.packing import assemble_windows, load_tokenizer, pack_documents
from rentframe.llm.queries import packed_pieces, packing_tokenizer
from rentframe.llm.round_robin import Schedule
from rentframe.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, SyntheticTextGenerator, create_documents_df
from tests.support import collect_sorted_rows


@cache
def plain_tokenizer(name="byte_bpe_50k"):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")
    )
    tokenizer.encode_special_tokens = True
    return tokenizer


def encode_text(text, name="byte_bpe_50k"):
    return [*plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 1]


def simulate_deficit_round_robin(queue_sizes, weights, window_size):
    """Return (queue, token index) pairs in sequential deficit round-robin order."""
    sent = [0] * len(queue_sizes)
    deficits = [0.0] * len(queue_sizes)
    stream = []
    while active_queues := [
        queue for queue, size in enumerate(queue_sizes) if sent[queue] < size
    ]:
        for queue in active_queues:
            deficits[queue] += (
                window_size * weights[queue] / sum(weights[q] for q in active_queues)
            )
            while deficits[queue] >= 1 and sent[queue] < queue_sizes[queue]:
                stream.append((queue, sent[queue]))
                sent[queue], deficits[queue] = sent[queue] + 1, deficits[queue] - 1
    return stream


def assert_contiguous(pieces, window_size):
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert divmod(position, window_size) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length <= window_size - piece.offset
        position += piece.length


@pytest.mark.parametrize("seed", range(20))
def test_schedule_matches_sequential_deficit_round_robin(seed):
    rng = np.random.default_rng(seed)
    queues = rng.integers(4, size=30)
    lengths = rng.integers(1, 90, 30)
    weights = rng.uniform(0.01, 1, 5)
    offsets = np.array([lengths[:i][queues[:i] == queues[i]].sum() for i in range(30)])
    queue_sizes = np.bincount(queues, lengths, 5).astype(int)
    stream = {}
    pieces = Schedule.plan(queue_sizes, weights, 32).cut(queues, offsets, lengths)
    for i, start, length, position in zip(*pieces, strict=True):
        stream |= {
            position + step: (queues[i], offsets[i] + start + step)
            for step in range(length)
        }
    assert stream == dict(
        enumerate(simulate_deficit_round_robin(queue_sizes, weights, 32))
    )


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k", "word_bpe_49k"])
def test_packs_each_token_exactly_once_for_edge_case_rows(spark, vocabulary):
    tokenizer = load_tokenizer(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], f"{vocabulary}.json"), end_id=1
    )
    pieces = pack_documents(
        create_documents_df(spark, EDGE_CASE_ROWS),
        tokenizer,
        window=512,
        shares={"web": 0.7, "absent": 0.3},
    ).collect()
    assert_contiguous(pieces, 512)
    actual = [
        (p.doc_id, *token)
        for p in pieces
        for token in zip(count(p.start), np.frombuffer(p.ids, "<u4").tolist())
    ]
    expected = [
        (doc_id, *token)
        for doc_id, text, *_ in EDGE_CASE_ROWS
        for token in enumerate(encode_text(text, vocabulary))
    ]
    assert Counter(actual) == Counter(expected)


def test_windows_match_target_shares_until_a_source_is_exhausted(spark):
    generator = SyntheticTextGenerator()
    shares = {"web": 0.5, "books": 0.303}
    rows = [
        (i, generator.text(1 + i % 70), "aa", ["web", "books", "code", None][i % 4])
        for i in range(400)
    ]
    single_partition_df, multi_partition_df = (
        pack_documents(
            create_documents_df(spark, rows, num_partitions),
            packing_tokenizer(spark),
            256,
            shares,
        )
        for num_partitions in (1, 4)
    )
    assert collect_sorted_rows(single_partition_df) == collect_sorted_rows(
        multi_partition_df
    )
    pieces = multi_partition_df.toPandas()
    tokens_by_window = pieces.pivot_table(
        "length", "sequence_id", "source", "sum", fill_value=0
    )[list(shares)]
    mixed_windows = tokens_by_window[
        : pieces[pieces.source == "web"].sequence_id.max() - 1
    ]
    assert len(mixed_windows) > 30
    for source, share in shares.items():
        assert (mixed_windows[source] - 256 * share).abs().max() <= 3
        assert abs(mixed_windows[source].sum() - 256 * share * len(mixed_windows)) <= 3


def test_assembles_windows_in_order_and_pads_last_window(spark):
    text = SyntheticTextGenerator().text(30)
    token_ids = encode_text(text)
    windows = collect_sorted_rows(
        assemble_windows(
            pack_documents(
                create_documents_df(spark, [(1, text)]), packing_tokenizer(spark), 16
            ),
            16,
            pad_id=7,
        )
    )
    assert sum(size for _, size, _, _ in windows) == len(token_ids)
    assert np.frombuffer(
        b"".join(window[-1] for window in windows), "<u4"
    ).tolist() == token_ids + [7] * (-len(token_ids) % 16)


def test_handles_empty_input(spark):
    assert (
        collect_sorted_rows(
            pack_documents(create_documents_df(spark, []), packing_tokenizer(spark))
        )
        == []
    )


def test_windows_match_source_distribution_on_sample_data(spark, data):
    docs = read_table(spark, data, "documents").collect()
    pieces = packed_pieces(spark, data).collect()
    tokens_by_doc = {doc.doc_id: np.array(encode_text(doc.text), "<u4") for doc in docs}
    assert_contiguous(pieces, 2048)
    packed_counts = Counter()
    counts_by_source = defaultdict(Counter)
    for piece in sorted(pieces):
        assert piece.start == packed_counts[piece.doc_id] and piece.doc_tokens == len(
            tokens_by_doc[piece.doc_id]
        )
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][
                piece.start : piece.start + piece.length
            ].tobytes()
        )
        packed_counts[piece.doc_id] += piece.length
        counts_by_source[piece.source][piece.sequence_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    for window_counts in counts_by_source.values():
        expected = 2048 * window_counts.total() / packed_counts.total()
        assert all(
            abs(window_counts[i] - expected) <= len(counts_by_source)
            for i in range(packed_counts.total() // 2048)
        )
