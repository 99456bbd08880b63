"""Tests that BPE encoding matches tiktoken and that decoding restores the original bytes."""

import base64
import hashlib
import os
import random
import sys
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from rentframe.llm.bpe import BytePairCodec, decode_ids, encode_texts
from rentframe.llm.chunk_cache import SPLIT_PATTERN, ChunkCache
from rentframe.llm.queries import bpe_round_trip
from rentframe.sources.tables import read_table, create_small_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SyntheticTextGenerator,
    create_documents_df,
    sorted_rows,
)
from tests.support import get_physical_plan, collect_sorted_rows

WHITESPACE_CHARS = " \t\n\r\x1c\x85  　"
FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"'.!-=_0179aesZé«ßж語\N{HOUSE BUILDING}́\0",
    "  ",
    "'ll",
    "the",
    "ing",
]


@cache
def codec_and_oracle(name="byte_bpe_50k"):
    content = Path(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken").read_text()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, content.splitlines())
    }
    oracle = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return BytePairCodec.parse(content), oracle


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k", "byte_bpe_multi_50k"])
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_arbitrary_text_matches_tiktoken_and_round_trips(vocabulary, texts):
    codec, oracle = codec_and_oracle(vocabulary)
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [oracle.encode_ordinary(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_unicode_letter_and_digit_classes_match_tiktoken():
    # In this vocabulary, a character merges with a preceding "a" or "1" only if both are in one pre-tokenized piece.
    tokens = [
        prefix + bytes([byte]) for prefix in (b"", b"a", b"1") for byte in range(256)
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    oracle = tiktoken.Encoding(
        "pairs", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 61),
    ]
    texts = [f"a{character} 1{character}" for character in map(chr, code_points)]
    encoded = zip(
        texts, BytePairCodec(ranks).encode(pa.array(texts)).to_pylist(), strict=True
    )
    assert [text for text, ids in encoded if ids != oracle.encode_ordinary(text)] == []


@pytest.mark.parametrize("alphabet", ["a", "ab", "-", "=-", "01", "etaoinsh"])
def test_very_long_piece_matches_tiktoken(alphabet):
    codec, oracle = codec_and_oracle()
    piece = "".join(random.Random(0).choices(alphabet, k=20_001))
    assert codec.encode_piece(piece) == oracle.encode_ordinary(piece)


def test_merge_rank_takes_precedence_over_longest_match():
    codec = BytePairCodec(
        {bytes([byte]): byte for byte in range(256)} | {b"bc": 256, b"ab": 257}
    )
    assert codec.encode_piece("abc") == [ord("a"), 256] and codec.encode_piece(
        "abd"
    ) == [257, ord("d")]
    with pytest.raises(ValueError, match="every byte"):
        BytePairCodec({b"a": 0})


def test_cache_eviction_does_not_change_token_ids():
    oracle = codec_and_oracle()[1]
    generator = SyntheticTextGenerator()
    cache_misses = []

    def encode(chunks):
        cache_misses.extend(chunks)
        return [oracle.encode_ordinary(chunk) for chunk in chunks]

    small_cache = ChunkCache(encode, size=500)
    for text in (generator.text(50) for _ in range(20)):
        assert small_cache.encode(pa.array([text])).to_pylist() == [
            oracle.encode_ordinary(text)
        ]
    assert len(set(cache_misses)) < len(cache_misses) < 20 * 50


def test_edge_case_rows_round_trip_without_shuffle(spark):
    codec, oracle = codec_and_oracle()
    texts = [(doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS]
    encoded = encode_texts(create_documents_df(spark, EDGE_CASE_ROWS), codec)
    decoded = decode_ids(encoded, codec)
    assert sorted_rows(encoded.collect()) == sorted_rows(
        [(doc_id, oracle.encode_ordinary(text)) for doc_id, text in texts]
    )
    assert sorted_rows(decoded.collect()) == sorted_rows(
        [(doc_id, text.encode()) for doc_id, text in texts]
    )
    assert "Exchange" not in get_physical_plan(decoded)
    assert (
        collect_sorted_rows(
            decode_ids(encode_texts(create_documents_df(spark, []), codec), codec)
        )
        == []
    )


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    codec, oracle = codec_and_oracle()
    invalid_df = spark.sql("SELECT 1 AS doc_id, string(x'61ff') AS text")
    assert collect_sorted_rows(encode_texts(invalid_df, codec)) == [
        (1, oracle.encode_ordinary("a\ufffd"))
    ]


def test_unknown_ids_decode_to_null(spark):
    rows = enumerate([[64], [], None, [64, None], [-1], [64, 50_256], [65]])
    decoded = decode_ids(
        create_small_table(spark, rows, "doc_id long, ids array<int>").coalesce(1),
        codec_and_oracle()[0],
    )
    assert [content for _, content in collect_sorted_rows(decoded)] == [
        b"a",
        b"",
        None,
        None,
        None,
        None,
        b"b",
    ]


def test_sample_data_matches_tiktoken_and_round_trips(spark, data):
    expected = []
    for doc_id, text, *_ in read_table(spark, data, "documents").collect():
        ids = codec_and_oracle()[1].encode_ordinary(text)
        digests = [
            hashlib.sha256(content.encode()).hexdigest()
            for content in (" ".join(map(str, ids)), text)
        ]
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(bpe_round_trip(spark, data)) == sorted(expected)
