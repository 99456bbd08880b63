"""Toxicity scores from a convolutional classifier, with a threshold calibrated for each language."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentframe.llm.batches import (
    BroadcastModel,
    doc_id,
    map_texts,
    stage_with_small_batches,
    text_hash,
    sanitized_text,
)
from rentframe.llm.model_store import StoredModel, store_model
from rentframe.llm.text_cnn import NetworkSettings, TextCNN
from rentframe.llm.training import SampleLimits, calibrate_thresholds, draw_sample
from rentframe.operators.joins import Lookup

DEFAULT_SAMPLE = SampleLimits(rows=20_000, text_bytes=32 << 20)


@dataclass(frozen=True)
class _ModelSettings:
    network: NetworkSettings
    precision: float


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_limits: SampleLimits = DEFAULT_SAMPLE,
    settings: NetworkSettings | None = None,
    precision: float = 0.5,
    seed: int = 0,
    model_folder: str | None = None,
) -> DataFrame:
    """Return (doc_id, lang, text_hash, score, threshold, flagged) per row. The score depends only on the text.

    The network is trained on a sample, capped by `sample_limits`, of the documents labelled 0 or 1 in `labels`
    (doc_id, toxic); other labels are ignored. The remaining labelled documents calibrate the thresholds: a row is
    `flagged` at or above the score where documents in its `lang` are toxic with the given `precision`. Null is
    treated as its own language, and a language without labels uses `precision` as its threshold. Empty texts are
    also scored. If there are no positive labels, no rows are flagged.

    If `model_folder` is set, the network and its thresholds are saved there for `apply_toxicity_model`.
    """
    valid_labels = labels.select(
        doc_id(), F.col("toxic").cast("int").alias("label")
    ).where("label IN (0, 1)")
    train_sample = draw_sample(
        docs.select(doc_id(), sanitized_text()), valid_labels, sample_limits, seed
    )
    network = TextCNN.fit(train_sample.rows, settings or NetworkSettings(), seed)
    scores = _predict_scores(docs, network)
    calibration_set = scores.join(
        train_sample.left_out(valid_labels), "doc_id"
    ).withColumn("positive", F.col("label") == 1)
    thresholds = Lookup(
        calibrate_thresholds(calibration_set, "lang", precision),
        ["lang"],
        match_nulls=True,
    )
    if model_folder:
        model_settings = _ModelSettings(network.settings, precision)
        store_model(
            docs.sparkSession,
            model_folder,
            model_settings,
            network.weights(),
            thresholds.table,
        )
    return _apply_thresholds(scores, thresholds, precision)


def apply_toxicity_model(docs: DataFrame, model_folder: str) -> DataFrame:
    """Score documents with a model saved by `score_toxicity`, without retraining, and return the same columns."""
    stored_model = StoredModel.live_in(docs.sparkSession, model_folder)
    model_settings = stored_model.settings(_ModelSettings)
    scores = _predict_scores(
        docs, TextCNN.restore(model_settings.network, stored_model.weights())
    )
    return _apply_thresholds(
        scores,
        Lookup(stored_model.thresholds(), ["lang"], match_nulls=True),
        model_settings.precision,
    )


def _predict_scores(docs: DataFrame, network: TextCNN) -> DataFrame:
    broadcast_network = BroadcastModel(docs.sparkSession, network)
    texts = docs.select(
        doc_id(),
        F.col("lang").cast("string").alias("lang"),
        text_hash(),
        sanitized_text(),
    )
    return stage_with_small_batches(
        map_texts(
            texts,
            lambda batch: [broadcast_network.value.predict(batch)],
            "score double",
        )
    )


def _apply_thresholds(
    scores: DataFrame, thresholds: Lookup, precision: float
) -> DataFrame:
    threshold = F.coalesce("threshold", F.lit(precision))
    return thresholds.join(scores).withColumns(
        {"threshold": threshold, "flagged": F.col("score") >= threshold}
    )
