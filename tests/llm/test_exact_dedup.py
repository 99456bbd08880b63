"""Tests for exact deduplication against an in-memory reference, and for the structure of its index."""

import hashlib
import re
from collections import defaultdict

import pytest

from rentframe.llm.exact_dedup import find_exact_duplicates, find_in_index
from rentframe.llm.queries import EXACT_COPIES_SQL, exact_copies
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, sorted_rows
from tests.support import database, get_physical_plan, collect_sorted_rows, values

ROWS = [
    *(
        (doc_id, "a third of all" if doc_id % 3 == 0 else f"text {doc_id % 700}")
        for doc_id in range(1500)
    ),
    *(
        (2000 + i, text)
        for i, text in enumerate(
            ["a b", "a\v\f\r b", " a b", "a b ", "A b", "a\u00a0b", "a\x1cb"]
        )
    ),
    *EDGE_CASE_ROWS,
]


def brute_force_exact_dedup(rows):
    groups = defaultdict(list)
    for row_index, (doc_id, text, *_) in enumerate(rows):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(
            (doc_id is None, doc_id, row_index)
        )
    return sorted_rows(
        [
            (
                doc_id,
                min(group)[1],
                len(group),
                row_index == min(group)[2],
                hashlib.sha256(text.encode()).hexdigest(),
            )
            for text, group in groups.items()
            for _, doc_id, row_index in group
        ]
    )


def build_reference_hash_buckets(keys, key_bits, capacity):
    """Return the (lowest key, local depth) of each bucket in a textbook extendible hash table."""
    buckets = {"": []}
    for key in keys:
        pending = [f"{key:0{key_bits}b}"]
        while pending:
            bits = pending.pop()
            prefix = next(prefix for prefix in buckets if bits.startswith(prefix))
            buckets[prefix].append(bits)
            if len(buckets[prefix]) > capacity:
                pending += buckets.pop(prefix)
                buckets |= {prefix + "0": [], prefix + "1": []}
    return sorted(
        (int(prefix.ljust(key_bits, "0"), 2), len(prefix)) for prefix in buckets
    )


@pytest.mark.parametrize("key_bits", [60, 5])
def test_duplicate_groups_are_exact_despite_hash_collisions(
    spark, either_size, key_bits
):
    result = find_exact_duplicates(
        create_documents_df(spark, ROWS), bucket_capacity=4, key_bits=key_bits
    )
    assert sorted_rows(result.drop("text_hash").collect()) == brute_force_exact_dedup(
        ROWS
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))


def test_stored_index_uses_extendible_hashing_with_chaining(spark, tmp_path):
    find_exact_duplicates(
        create_documents_df(spark, ROWS), str(tmp_path), bucket_capacity=8, key_bits=11
    )
    directory, pages = (
        spark.read.parquet(f"{tmp_path}/{name}").toPandas()
        for name in ("directory", "pages")
    )
    buckets = sorted(set(zip(directory.bucket, directory.local_depth, strict=True)))
    assert buckets == build_reference_hash_buckets(set(pages.key), 11, 8)
    assert (
        directory.local_depth.nunique() > 1
        and len(directory) == 2 ** directory.local_depth.max()
    )
    assert pages.groupby("bucket").key.nunique().max() <= 8
    chains = pages.groupby("key").link
    assert chains.max().max() > 1 and (chains.max() == chains.size()).all()


@pytest.mark.parametrize(
    ("key_bits", "either_size"), [(60, "small"), (9, "large")], indirect=["either_size"]
)
def test_new_batch_is_matched_against_stored_index(
    spark, tmp_path, key_bits, either_size
):
    indexed_rows = [*ROWS, (None, "without an id"), (7, "a second text with this id")]
    new_rows = [
        *((i, f"text\t{i}") for i in range(600, 900)),
        *[(1, "a third  of all")] * 400,
        *indexed_rows[1500:],
    ]
    find_exact_duplicates(
        create_documents_df(spark, indexed_rows),
        str(tmp_path),
        bucket_capacity=8,
        key_bits=key_bits,
    )
    groups = {
        digest: (True, keep_id, size)
        for _, keep_id, size, _, digest in brute_force_exact_dedup(indexed_rows)
    }
    expected = [
        (doc_id, *groups.get(digest, (False, None, 0)), digest)
        for doc_id, *_, digest in brute_force_exact_dedup(new_rows)
    ]
    result = find_in_index(
        create_documents_df(spark, new_rows),
        create_documents_df(spark, indexed_rows),
        str(tmp_path),
    )
    assert sorted_rows(result.drop("text_hash").collect()) == sorted_rows(expected)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))


def test_handles_empty_input_and_empty_index(spark, tmp_path):
    empty_df = create_documents_df(spark, [])
    assert collect_sorted_rows(find_exact_duplicates(empty_df, str(tmp_path))) == []
    assert collect_sorted_rows(find_in_index(empty_df, empty_df, str(tmp_path))) == []
    result = find_in_index(
        create_documents_df(spark, EDGE_CASE_ROWS), empty_df, str(tmp_path)
    )
    assert values(result, "known") == [False] * len(EDGE_CASE_ROWS)


def test_sample_data_matches_reference_sql(spark, data):
    assert collect_sorted_rows(exact_copies(spark, data)) == sorted(
        database(data).cursor().sql(EXACT_COPIES_SQL).fetchall()
    )
