"""Tests that saved models reproduce their original predictions. Toxic and low-quality texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentframe.llm.language_id import (
    SubwordSettings,
    apply_language_classifier,
    identify_languages,
)
from rentframe.llm.model_store import StoredModel, store_model
from rentframe.llm.quality import apply_quality_model, resample_by_quality
from rentframe.llm.text_cnn import NetworkSettings
from rentframe.llm.toxicity import apply_toxicity_model, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SyntheticTextGenerator,
    create_documents_df,
    labels,
)
from tests.support import assert_same_rows, collect_sorted_rows, values


@pytest.fixture(scope="module")
def authors():
    return {lang: SyntheticTextGenerator(lang) for lang in ("aa", "bb")}


@pytest.fixture(scope="module")
def docs(spark, authors):
    def generate_text(doc_id, generator):
        text = generator.edited(generator.text(40), ["grubnik"] * (doc_id % 5 == 0))
        return text.upper().replace(" ", "!! ") if doc_id % 7 == 0 else text

    rows = [
        (doc_id, generate_text(doc_id, authors[lang]), lang)
        for doc_id, lang in enumerate([*authors] * 200)
    ]
    return create_documents_df(spark, rows + EDGE_CASE_ROWS)


@pytest.fixture(scope="module")
def marks(spark):
    return labels(
        spark,
        [(doc_id, int(doc_id % 7 > 0), int(doc_id % 5 == 0)) for doc_id in range(400)],
    )


def test_saved_toxicity_model_reproduces_scores_and_threshold(
    spark, authors, docs, marks, tmp_path
):
    model_dir = str(tmp_path)
    settings = NetworkSettings(bucket_bits=16, widths=(1, 4))
    expected_df = score_toxicity(
        docs, marks, settings=settings, precision=0.6, model_folder=model_dir
    )
    assert_same_rows(
        collect_sorted_rows(apply_toxicity_model(docs, model_dir)),
        collect_sorted_rows(expected_df),
        tolerance=1e-6,
    )
    unseen_df = create_documents_df(
        spark,
        [
            (1, authors["aa"].text(30), "new"),
            (2, authors["aa"].text(30) + " grubnik", "new"),
        ],
    )
    predictions_df = apply_toxicity_model(unseen_df, model_dir).select(
        "doc_id", "threshold", "flagged"
    )
    assert collect_sorted_rows(predictions_df) == [(1, 0.6, False), (2, 0.6, True)]


def test_saved_language_classifier_does_not_require_labels(docs, tmp_path):
    expected_df = identify_languages(
        docs,
        settings=SubwordSettings(bucket_bits=14, steps=200),
        model_folder=str(tmp_path),
    )
    actual_df = apply_language_classifier(docs.select("doc_id", "text"), str(tmp_path))
    assert_same_rows(
        collect_sorted_rows(actual_df),
        collect_sorted_rows(expected_df.drop("held_out")),
        tolerance=1e-6,
    )


def test_saved_quality_model_preserves_threshold(spark, authors, docs, marks, tmp_path):
    expected_df = resample_by_quality(
        docs, marks, bucket_bits=14, seed=3, model_folder=str(tmp_path)
    )
    assert_same_rows(
        collect_sorted_rows(apply_quality_model(docs, str(tmp_path))),
        collect_sorted_rows(expected_df),
    )
    low_quality_df = create_documents_df(
        spark,
        [
            (doc_id, authors["aa"].text(80).upper().replace(" ", "!! "))
            for doc_id in range(20)
        ],
    )
    assert set(values(apply_quality_model(low_quality_df, str(tmp_path)), "kept")) == {
        False
    }


def test_failed_save_keeps_previous_model_active(spark, tmp_path):
    store_model(
        spark, str(tmp_path), NetworkSettings(filters=1), {"output": np.ones(3)}
    )
    failing_df = spark.range(1, numPartitions=1).select(
        F.raise_error("disk full").cast("double").alias("threshold")
    )
    with pytest.raises(Exception, match="disk full"):
        store_model(
            spark,
            str(tmp_path),
            NetworkSettings(filters=2),
            {"output": np.zeros(6)},
            failing_df,
        )
    active_model = StoredModel.live_in(spark, str(tmp_path))
    assert active_model.settings(
        NetworkSettings
    ).filters == 1 and active_model.weights()["output"].tolist() == [1, 1, 1]
