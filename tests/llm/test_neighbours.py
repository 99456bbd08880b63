"""Tests for approximate nearest neighbour search against brute force."""

from itertools import product

import numpy as np
import pytest

from rentframe.llm.multiprobe import HashTables, likeliest_perturbations
from rentframe.llm.neighbours import IndexSettings, measure_recall, nearest_neighbours
from rentframe.llm.queries import nearest_embeddings
from rentframe.sources.tables import read_table, create_small_table
from tests.support import NAN, assert_same_rows, collect_sorted_rows


def create_embeddings_df(spark, rows):
    padded_rows = [(*row, "extra", "extra", "extra") for row in rows]
    return create_small_table(
        spark,
        padded_rows,
        "vec_id long, embedding array<double>, key string, shard string, query_id string",
    )


def units(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def check_ranking_and_get_recall(results, vectors, query_ids):
    """Validate scores and ranks, and return recall@5."""
    similarities = units(vectors) @ units(vectors).T
    hits = 0
    for query_id in query_ids:
        actual = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in actual] == [1, 2, 3, 4, 5] and query_id not in [
            row.vec_id for row in actual
        ]
        assert actual == sorted(actual, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in actual] == pytest.approx(
            [similarities[query_id, row.vec_id] for row in actual], abs=1e-12
        )
        expected_ids = [
            vec_id
            for vec_id in np.argsort(-similarities[query_id].round(12), kind="stable")
            if vec_id != query_id
        ][:5]
        hits += len({row.vec_id for row in actual} & set(expected_ids))
    return hits / (5 * len(query_ids))


def test_recall_on_random_vectors_with_many_duplicates(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 24)) * rng.uniform(0.1, 10, (3000, 1))
    vectors[::3] = vectors[0]
    df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    queries_df = df.where("vec_id % 10 = 0")
    neighbours_df = nearest_neighbours(
        queries_df, df, 5, IndexSettings(shard_bytes=100_000)
    )
    recall = check_ranking_and_get_recall(
        neighbours_df.collect(), vectors, range(0, 3000, 10)
    )
    assert recall >= 0.93 and measure_recall(
        neighbours_df, queries_df, df, 5
    ) == pytest.approx(recall)


def test_outlier_query_returns_k_neighbours(spark):
    vectors = np.random.default_rng(1).normal(1, 0.001, (300, 8))
    vectors[0] *= -1
    df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    check_ranking_and_get_recall(
        nearest_neighbours(df.where("vec_id < 2"), df, 5).collect(), vectors, [0, 1]
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, NAN],
        [1.0, float("inf")],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (3, [1e200, 1e200]),
        (2, [1e200, 1e200]),
        (4, [-1e-200, 0.0]),
        (4, [-1e-200, 0.0]),
    ]
    df = create_embeddings_df(
        spark, [*rows, *enumerate(invalid_vectors, start=10), (None, [1.0, 0.0])]
    )
    neighbours_df = nearest_neighbours(df.where("vec_id = 1 OR vec_id >= 10"), df, 5)
    assert_same_rows(
        collect_sorted_rows(neighbours_df),
        [(1, 1, 2, 0.5**0.5), (1, 2, 3, 0.5**0.5), (1, 3, 4, -1.0)],
    )


def test_returns_no_neighbours_without_candidates(spark):
    for df in (
        create_embeddings_df(spark, []),
        create_embeddings_df(spark, [(1, [1.0])]),
    ):
        assert collect_sorted_rows(nearest_neighbours(df, df, 5)) == []


def test_generates_each_perturbation_once_with_nearest_boundaries_first():
    perturbations = likeliest_perturbations(4, 1000).tolist()
    assert sorted(perturbations) == sorted(map(list, product([-1, 0, 1], repeat=4)))
    assert perturbations[:4] == [[0, 0, 0, 0], [1, 0, 0, 0], [0, 1, 0, 0], [1, 1, 0, 0]]


def test_earlier_probes_have_higher_hit_rates_and_distant_vectors_rarely_collide():
    rng = np.random.default_rng(2)
    tables = HashTables.draw(32, tables=4, functions=10, probes=64, seed=0)
    queries, far_vectors = units(rng.normal(size=(2, 3000, 32)))
    near_vectors = units(queries + rng.normal(0, 0.04, queries.shape))
    hit_rates = (tables.probes(queries) == tables.keys(near_vectors)[..., None]).mean(
        axis=(0, 1)
    )
    binned_hit_rates = [
        hit_rates[start : 4 * start or 1].mean() for start in (0, 1, 4, 16)
    ]
    assert binned_hit_rates == sorted(binned_hit_rates, reverse=True)
    assert (
        tables.finds(queries, near_vectors).mean() > 0.95
        and tables.finds(queries, far_vectors).mean() < 0.01
    )


def test_recall_on_sample_data(spark, data):
    vectors = np.array(
        [
            row.embedding
            for row in read_table(spark, data, "embeddings").orderBy("vec_id").collect()
        ]
    )
    assert (
        check_ranking_and_get_recall(
            nearest_embeddings(spark, data).collect(),
            vectors,
            range(0, len(vectors), 50),
        )
        >= 0.9
    )
