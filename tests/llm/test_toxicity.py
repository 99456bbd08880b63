"""Tests for the toxicity classifier, evaluated on held-out accuracy. Toxic terms are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from rentframe.llm.queries import toxicity_scores
from rentframe.llm.text_cnn import NetworkSettings, TextCNN
from rentframe.llm.toxicity import score_toxicity
from rentframe.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SyntheticTextGenerator,
    create_documents_df,
    get_sorted_ids,
    labels,
)
from tests.support import collect_sorted_rows, values

INSULTS = {"aa": ["grubnik", "GRUBNIKS", "«zorfle»"], "bb": ["quaxtrö", "quaxtröne!"]}


def test_flags_toxic_terms_at_any_position_in_unlabelled_documents(spark):
    rows = list(EDGE_CASE_ROWS)
    label_rows = [
        (9001, 1, None),
        (9002, 1, 0),
        (9007, 1, 7),
        (None, 1, 1),
        (12345, 1, 1),
    ]
    for doc_id in range(800):
        lang = ["aa", "bb"][doc_id % 2]
        generator = SyntheticTextGenerator(lang, doc_id)
        is_toxic = doc_id % 5 == 0
        text = generator.text(20 + doc_id % 150)
        rows.append(
            (
                doc_id,
                generator.edited(
                    text, generator.random.choices(INSULTS[lang], k=is_toxic)
                ),
                lang,
            )
        )
        label_rows += [(doc_id, 1, int(is_toxic))] * (doc_id < 600)
    rows.append((1000, SyntheticTextGenerator().text(40_000) + " grubnikery", "aa"))
    predictions = score_toxicity(
        create_documents_df(spark, rows), labels(spark, label_rows)
    ).collect()
    assert get_sorted_ids(predictions) == get_sorted_ids(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in predictions if row.flagged} == {
        *range(0, 800, 5),
        1000,
    }
    assert (
        len({row.score for row in predictions if row.doc_id in (9001, 9002, 9003)}) == 1
    )


def test_wide_filters_learn_toxic_phrase_of_non_toxic_words():
    generator = SyntheticTextGenerator()
    settings = NetworkSettings(min_steps=3000, embedding_rate=0.1)
    phrases = ["dost blik", "blik dost"]
    texts = [
        f"{generator.text(3)} {phrases[i % 2]} {generator.text(3)}" for i in range(1600)
    ]
    texts += [generator.text(8) for _ in range(1600)]
    y_true = np.array([phrases[1] in text for text in texts])
    train_mask = np.arange(len(texts)) % 5 > 0
    network = TextCNN.fit(
        pa.record_batch({"text": texts, "label": y_true.astype(int)}).filter(
            train_mask
        ),
        settings,
        0,
    )
    assert ((network.predict(pa.array(texts)) >= 0.5) == y_true)[
        ~train_mask
    ].mean() > 0.98


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = TextCNN(NetworkSettings(bucket_bits=10, dimensions=3, filters=2), rng)
    network.embeddings[1:] = rng.normal(0, 0.5, network.embeddings[1:].shape)
    network.output[:] = rng.normal(0, 1, len(network.output))
    texts = pa.array(["tako mi runesa ho", "", "ki tako"])
    y_true = np.array([1, 0, 0])
    dense_grads, buckets, word_grads = network._gradients(
        network._encode(texts), y_true
    )
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(embedding_grads, buckets, word_grads[:, None])
    embedding_grads[0] = 0
    for weights, gradient in zip(
        [*network._dense_weights(), network.embeddings],
        [*dense_grads, embedding_grads],
        strict=True,
    ):
        max_grad_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        losses = []
        for delta in (1e-3, -2e-3, 1e-3):
            weights[max_grad_index] += delta
            losses.append(-np.log(np.abs(1 - y_true - network.predict(texts))).sum())
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(
            gradient[max_grad_index], rel=0.02
        )


def test_batch_predictions_match_individual_predictions():
    rng = np.random.default_rng(2)
    network = TextCNN(NetworkSettings(bucket_bits=10), rng)
    network.embeddings[1:], network.output[:] = (
        rng.normal(0, 0.3, network.embeddings[1:].shape),
        0.1,
    )
    texts = ["ta", "", "ko mi", "ru ne sa ho ki"]
    individual_scores = [network.predict(pa.array([text]))[0] for text in texts]
    assert network.predict(pa.array(texts)) == pytest.approx(
        individual_scores, rel=1e-5
    )


def test_flags_nothing_without_toxic_labels(spark):
    assert set(
        values(
            score_toxicity(
                create_documents_df(spark, EDGE_CASE_ROWS), labels(spark, [])
            ),
            "flagged",
        )
    ) == {False}
    assert (
        collect_sorted_rows(
            score_toxicity(create_documents_df(spark, []), labels(spark, [(1, 1, 1)]))
        )
        == []
    )


def test_held_out_accuracy_and_recall_on_sample_data(spark, data):
    held_out_pdf = (
        toxicity_scores(spark, data)
        .join(read_table(spark, data, "labels"), "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert (
        held_out_pdf.predicted == held_out_pdf.toxic
    ).mean() >= 0.95 and held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() >= 0.6
