"""Tests for importance resampling. Low-quality texts are synthetic."""

import numpy as np
import pytest

from rentframe.llm.quality import resample_by_quality
from rentframe.llm.queries import quality_sample
from rentframe.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SyntheticTextGenerator,
    create_documents_df,
    get_sorted_ids,
    labels,
)
from tests.support import collect_sorted_rows, values


def generate_low_quality_text(generator, variant):
    words = generator.text(60).split()
    return [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(word for word in words[:6] for _ in range(10)),
    ][variant]


def test_rejects_unlabelled_low_quality_documents_and_keeps_clean_ones(spark):
    generator = SyntheticTextGenerator()
    rows = [
        (
            i,
            (
                generate_low_quality_text(generator, i % 3)
                if i % 5 == 0
                else generator.text(1 + i % 200)
            ),
        )
        for i in range(1500)
    ]
    label_rows = [(i, int(i % 5 > 0), 0) for i in range(700)] + [
        (1, 1, 0),
        (2, None, 0),
        (None, 0, 0),
    ]
    actual = resample_by_quality(
        create_documents_df(spark, rows + EDGE_CASE_ROWS), labels(spark, label_rows)
    ).collect()
    assert get_sorted_ids(actual) == get_sorted_ids(rows + EDGE_CASE_ROWS)
    assert {row.doc_id for row in actual if not row.kept} - {9009} == set(
        range(0, 1500, 5)
    )
    assert {
        (row.n_tokens, row.log_weight)
        for row in actual
        if row.doc_id in (9001, 9002, 9003)
    } == {(0, 0.0)}


def test_sample_selects_top_keys_and_follows_importance_weights(spark, either_size):
    rows = [(i, ["ta", "ko"][i % 2]) for i in range(20_000)]
    labels_df = labels(
        spark, [(i, 1, 0) for i in range(20_000) if i % 2 == 0 or i % 6 == 1]
    )
    result_pdf = resample_by_quality(
        create_documents_df(spark, rows), labels_df, keep=500
    ).toPandas()
    assert set(result_pdf.doc_id[result_pdf.kept]) == set(
        result_pdf.nlargest(500, "key").doc_id
    )
    # "ta" makes up 75% of the target set but 50% of the corpus, and each text has two features.
    weights = np.exp(result_pdf.groupby(result_pdf.doc_id % 2).log_weight.first())
    assert weights.tolist() == pytest.approx([1.5**2, 0.5**2], rel=0.07)
    assert (result_pdf.doc_id[result_pdf.kept] % 2 == 0).mean() == pytest.approx(
        weights[0] / weights.sum(), abs=0.04
    )


def test_sample_is_independent_of_partitioning(spark):
    rows = [(i, SyntheticTextGenerator(seed=i).text(5)) for i in range(50)]
    labels_df = labels(spark, [(1, 1, 0)])
    single_partition_rows, multi_partition_rows = (
        collect_sorted_rows(
            resample_by_quality(
                create_documents_df(spark, rows, num_partitions), labels_df, keep=9
            )
        )
        for num_partitions in (1, 4)
    )
    assert (
        single_partition_rows == multi_partition_rows
        and sum(row[-1] for row in single_partition_rows) == 9
    )


def test_keeps_all_documents_when_target_set_is_empty(spark):
    for label_rows in ([], [(9004, 0, 0)]):
        assert set(
            values(
                resample_by_quality(
                    create_documents_df(spark, EDGE_CASE_ROWS),
                    labels(spark, label_rows),
                ),
                "kept",
            )
        ) == {True}
    assert (
        collect_sorted_rows(
            resample_by_quality(
                create_documents_df(spark, []), labels(spark, [(1, 1, 0)])
            )
        )
        == []
    )


def test_keeps_high_quality_documents_in_sample_data(spark, data):
    result_pdf = (
        quality_sample(spark, data)
        .join(read_table(spark, data, "labels"), "doc_id")
        .toPandas()
    )
    retention_rates = result_pdf.groupby("quality").kept.mean()
    assert retention_rates[1] >= 0.99 and retention_rates[0] <= 0.05
