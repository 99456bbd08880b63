"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rentframe.llm.components import connected_components
from rentframe.llm.minhash import Banding
from rentframe.llm.near_duplicates import find_near_duplicates
from rentframe.llm.queries import near_duplicate_classes
from rentframe.sources.tables import read_table, create_small_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SyntheticTextGenerator,
    create_documents_df,
    sorted_rows,
)
from tests.support import collect_sorted_rows, measure_rows_read_per_task, values


def brute_force_near_dedup(rows):
    """Compare all pairs and return (doc_id, class_id, n_links, class_size, kept) for each document."""
    tokenized = [(text or "").lower().encode().split() for _, text, *_ in rows]
    shingles = [
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        for tokens in tokenized
    ]
    link_counts, class_ids = Counter(), list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if 5 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]) - overlap):
            link_counts.update([a, b])
            class_ids = [
                class_ids[a] if class_id == class_ids[b] else class_id
                for class_id in class_ids
            ]
    members = defaultdict(list)
    for i, class_id in enumerate(class_ids):
        members[class_id].append((rows[i][0] is None, rows[i][0], i))
    return sorted_rows(
        [
            (doc_id, min(group)[1], link_counts[i], len(group), i == min(group)[2])
            for group in members.values()
            for _, doc_id, i in group
        ]
    )


def build_edge_case_corpus():
    generator = SyntheticTextGenerator()
    unique_words = (f"new{i}" for i in range(10**6))
    base_text = generator.text(150)
    shared_prefix = generator.text(120)
    edit_chain = [generator.text(100)]
    for _ in range(25):
        edit_chain.append(generator.edited(edit_chain[-1], [next(unique_words)]))
    numbered_words = [f"w{i}" for i in range(54)]
    texts = [
        *(
            generator.edited(base_text, [next(unique_words) for _ in range(i % 4)])
            for i in range(120)
        ),
        *(f"{shared_prefix} {generator.text(5 + i)}" for i in range(40)),
        *edit_chain,
        *(" ".join(numbered_words[:length]) for length in (54, 44, 43)),
        *(generator.text(length) for length in range(60)),
        base_text.upper().replace(" ", "\n"),
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def test_links_and_classes_match_brute_force_across_tiles(spark, either_size):
    rows = build_edge_case_corpus()
    actual_df = find_near_duplicates(
        create_documents_df(spark, rows), side_rows=16
    ).drop("text_hash")
    assert sorted_rows(actual_df.collect()) == brute_force_near_dedup(rows)


def test_classes_are_unchanged_when_link_counting_is_disabled(spark):
    rows = build_edge_case_corpus()
    actual_df = find_near_duplicates(
        create_documents_df(spark, rows), count_links=False, side_rows=8
    ).drop("text_hash")
    assert sorted_rows(actual_df.collect()) == sorted_rows(
        [(*row[:2], *row[3:]) for row in brute_force_near_dedup(rows)]
    )


@pytest.mark.parametrize("are_near_copies", [True, False])
def test_rows_read_scale_linearly_for_documents_with_shared_prefix(
    spark, are_near_copies
):
    shared_prefix = SyntheticTextGenerator().text(60)
    suffix_length = 1 if are_near_copies else 8
    class_sizes = []

    def measure_rows_read(num_docs):
        texts = [
            " ".join([shared_prefix, *(f"{doc_id}.{i}" for i in range(suffix_length))])
            for doc_id in range(num_docs)
        ]
        docs_df = create_documents_df(spark, list(enumerate(texts)))
        find_classes = partial(
            find_near_duplicates, docs_df, count_links=not are_near_copies, side_rows=2
        )
        return sum(
            measure_rows_read_per_task(
                spark,
                lambda: class_sizes.extend(set(values(find_classes(), "class_size"))),
            )
        )

    assert measure_rows_read(1600) < 4.5 * measure_rows_read(400)
    assert class_sizes == ([1600, 400] if are_near_copies else [1, 1])


def test_handles_input_without_candidate_pairs(spark):
    assert collect_sorted_rows(
        find_near_duplicates(create_documents_df(spark, [(1, "ta")])).drop("text_hash")
    ) == [(1, 1, 0, 1, True)]
    assert (
        collect_sorted_rows(find_near_duplicates(create_documents_df(spark, []))) == []
    )


def test_matches_brute_force_on_sample_data(spark, small_data):
    rows = read_table(spark, small_data, "documents").collect()
    assert sorted_rows(
        near_duplicate_classes(spark, small_data).collect()
    ) == brute_force_near_dedup(rows)


def test_chooses_most_selective_banding_that_meets_target_recall():
    banding = Banding.for_recall(0.8, 0.9999, hashes=192)
    assert banding == Banding(bands=31, rows=6)
    assert (
        banding.recall_at(0.8)
        >= 0.9999
        > max(Banding(30, 6).recall_at(0.8), Banding(192 // 7, 7).recall_at(0.8))
    )
    with pytest.raises(ValueError, match="can't give a recall"):
        Banding.for_recall(0.1, 0.9999, hashes=10)


def test_band_collisions_match_binomial_mean_and_variance():
    pairs = [
        [" ".join(f"{pair}.{word}" for word in range(size)) for size in (54, 44)]
        for pair in range(1000)
    ]
    hashes = (
        Banding(31, 6)
        .hashes(pa.array(sum(pairs, [])), 5, seed=0)
        .flatten()
        .to_numpy()
        .reshape(-1, 2, 31)
    )
    collision_counts = (hashes[:, 0] == hashes[:, 1]).sum(axis=1)
    collision_prob = 0.8**6
    assert np.mean(collision_counts) == pytest.approx(31 * collision_prob, rel=0.03)
    assert np.var(collision_counts) == pytest.approx(
        31 * collision_prob * (1 - collision_prob), rel=0.15
    )


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(path, path[1:], strict=False),
        *((500, node) for node in range(200, 501)),
        (900, 900),
    ]
    expected = [
        *((node, 0) for node in range(1, 100)),
        *((node, 200) for node in range(201, 501)),
    ]
    assert (
        collect_sorted_rows(
            connected_components(create_small_table(spark, edges, "a long, b long"))
        )
        == expected
    )
