"""Language identification using averaged, hashed subword embeddings and a linear softmax (Joulin et al., 2017)."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentframe.llm.batches import (
    BroadcastModel,
    doc_id,
    map_texts,
    stage_with_small_batches,
    sanitized_text,
)
from rentframe.llm.model_store import StoredModel, store_model
from rentframe.llm.training import SampleLimits, calibrate_thresholds, draw_sample
from rentframe.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    hashes_to_buckets,
    to_flat_bytes,
    list_sums,
    concat_ranges,
    short_hashes,
    split_words,
)
from rentframe.operators.joins import Lookup

UNDETERMINED = "und"
DEFAULT_SAMPLE = SampleLimits(rows=20_000, text_bytes=16 << 20)


@dataclass(frozen=True)
class SubwordSettings:
    """Hyperparameters. Subwords are n-grams of 1 to `longest_subword` bytes. Training runs `steps` passage batches."""

    bucket_bits: int = 18
    dimensions: int = 16
    longest_subword: int = 4
    longest_passage: int = 24
    steps: int = 1500
    batch_size: int = 32
    learning_rate: float = 0.5


@dataclass(frozen=True)
class _ModelSettings:
    languages: tuple[str, ...]
    subwords: SubwordSettings
    precision: float


class SubwordClassifier:
    """A linear classifier with a (dimensions, buckets) embedding matrix and one row of softmax weights per language."""

    def __init__(
        self, languages: list[str], settings: SubwordSettings, rng: np.random.Generator
    ):
        self.languages = languages
        self.settings = settings
        self.embeddings = np.zeros(
            (settings.dimensions, 1 << settings.bucket_bits), np.float32
        )
        self.output = rng.normal(0, 1, (len(languages), settings.dimensions)).astype(
            np.float32
        )

    @classmethod
    def fit(cls, rows: pa.RecordBatch, settings: SubwordSettings, seed: int) -> Self:
        """Train a classifier on (text, label) rows with stochastic gradient descent.

        Training examples are passages sampled with random lengths and positions. Whole documents are too easy
        to classify, so a model trained on them would not generalize to short texts.
        """
        rows = rows.filter(_has_letter(rows["text"]))
        rng = np.random.default_rng(seed)
        languages, labels = np.unique(
            rows["label"].to_numpy(zero_copy_only=False), return_inverse=True
        )
        classifier = cls(languages.tolist(), settings, rng)
        if len(languages) < 2:
            return classifier
        words = _words(rows["text"])
        buckets, offsets = classifier._subwords(words.vocabulary)
        text_lengths = np.diff(words.bounds)
        subword_counts = np.diff(offsets)
        for step in range(settings.steps):
            text_indices = rng.integers(len(labels), size=settings.batch_size)
            target_lengths = np.exp(
                rng.uniform(0, np.log(settings.longest_passage + 1), len(text_indices))
            ).astype(int)
            lengths = np.minimum(target_lengths, text_lengths[text_indices])
            starts = words.bounds[text_indices] + rng.integers(
                text_lengths[text_indices] - lengths + 1
            )
            tokens = words.indices[concat_ranges(starts, lengths)]
            sizes = list_sums(subword_counts[tokens], lengths_to_offsets(lengths))
            subwords = buckets[concat_ranges(offsets[tokens], subword_counts[tokens])]
            classifier._descend(
                subwords,
                sizes,
                labels[text_indices],
                settings.learning_rate * (1 - step / settings.steps),
            )
        return classifier

    @classmethod
    def restore(
        cls,
        languages: list[str],
        settings: SubwordSettings,
        weights: Mapping[str, np.ndarray],
    ) -> Self:
        """Restore a classifier from saved `weights`."""
        classifier = cls(languages, settings, np.random.default_rng(0))
        classifier.embeddings, classifier.output = (
            weights["embeddings"],
            weights["output"],
        )
        return classifier

    def weights(self) -> dict[str, np.ndarray]:
        """Return the learned parameters, keyed by name."""
        return {"embeddings": self.embeddings, "output": self.output}

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's most likely language and its probability, or `UNDETERMINED` and 0 if unclassifiable."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        words = _words(texts)
        buckets, offsets = self._subwords(words.vocabulary)
        sizes = np.maximum(list_sums(np.diff(offsets)[words.indices], words.bounds), 1)
        # Averaging and the output layer are both linear, so apply the layer first if it leaves fewer dimensions to sum.
        project_first = len(self.languages) < self.settings.dimensions
        table = self.output @ self.embeddings if project_first else self.embeddings
        word_sums = (
            list_sums(row.take(buckets), offsets).astype(float) for row in table
        )
        means = (
            np.stack(
                [list_sums(row.take(words.indices), words.bounds) for row in word_sums]
            )
            / sizes
        )
        probabilities = _softmax(means if project_first else self.output @ means)
        has_letter = _has_letter(texts).to_numpy(zero_copy_only=False)
        predictions = pa.array(self.languages).take(probabilities.argmax(axis=0))
        return (
            pc.if_else(has_letter, predictions, UNDETERMINED),
            probabilities.max(axis=0) * has_letter,
        )

    def _subwords(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the subword hash buckets and per-word offsets. Words are padded with a space at each end."""
        space, separator = (pa.scalar(value, vocabulary.type) for value in (b" ", b""))
        data, offsets = to_flat_bytes(
            pc.binary_join_element_wise(space, vocabulary, space, separator)
        )
        starts = np.arange(len(data))
        lengths = np.arange(1, self.settings.longest_subword + 1)
        in_bounds = (
            lengths <= (np.repeat(offsets[1:], np.diff(offsets)) - starts)[:, None]
        )
        buckets = [
            hashes_to_buckets(
                short_hashes(data, starts, length), self.settings.bucket_bits
            )
            for length in lengths
        ]
        return np.stack(buckets, axis=1)[in_bounds], lengths_to_offsets(
            list_sums(in_bounds.ravel(), offsets * len(lengths))
        )

    def _descend(
        self,
        subwords: np.ndarray,
        sizes: np.ndarray,
        labels: np.ndarray,
        learning_rate: float,
    ) -> None:
        """Run one gradient descent step on the log loss. `sizes` gives the number of `subwords` in each passage."""
        means = (
            np.add.reduceat(
                self.embeddings.take(subwords, axis=1),
                lengths_to_offsets(sizes)[:-1],
                axis=1,
            )
            / sizes
        )
        error = _softmax(self.output @ means)
        error[labels, np.arange(len(labels))] -= 1
        updates = (learning_rate * self.output.T @ error / sizes).astype(np.float32)
        for row, update in zip(self.embeddings, updates, strict=True):
            np.subtract.at(row, subwords, np.repeat(update, sizes))
        self.output -= learning_rate * error @ means.T / len(labels)


def identify_languages(
    docs: DataFrame,
    held_out: Column | None = None,
    sample_limits: SampleLimits = DEFAULT_SAMPLE,
    settings: SubwordSettings | None = None,
    precision: float = 0.9,
    seed: int = 0,
    model_folder: str | None = None,
) -> DataFrame:
    """Predict languages from text alone, returning (doc_id, held_out, lang_pred, score, threshold, accepted) per row.

    The classifier is trained on a sample of the rows that have a `lang` and for which `held_out` is not true. The
    rest of those rows calibrate a per-language score threshold for the target `precision`; predictions at or above
    it are `accepted`. Texts without letters, including null and empty ones, are `UNDETERMINED` with a score of 0
    and are not accepted. The same applies to every text if there is no usable training data.

    If `model_folder` is set, the classifier and its thresholds are saved there for `apply_language_classifier`.
    """
    is_held_out = F.coalesce(F.lit(held_out), F.lit(False))
    label = F.when(~is_held_out, F.col("lang").cast("string"))
    texts = docs.select(
        doc_id(), is_held_out.alias("held_out"), label.alias("label"), sanitized_text()
    )
    labelled = texts.dropna(subset=["label"])
    training_sample = draw_sample(
        labelled.select("doc_id", "text"),
        labelled.select("doc_id", "label"),
        sample_limits,
        seed,
    )
    classifier = SubwordClassifier.fit(
        training_sample.rows, settings or SubwordSettings(), seed
    )
    predictions = _predict_languages(texts, classifier)
    calibration_set = training_sample.left_out(predictions.dropna(subset=["label"]))
    calibration_set = calibration_set.withColumn(
        "positive", F.col("label") == F.col("lang_pred")
    )
    thresholds = Lookup(
        calibrate_thresholds(calibration_set, "lang_pred", precision), ["lang_pred"]
    )
    if model_folder:
        model_settings = _ModelSettings(
            tuple(classifier.languages), classifier.settings, precision
        )
        store_model(
            docs.sparkSession,
            model_folder,
            model_settings,
            classifier.weights(),
            thresholds.table,
        )
    return _apply_thresholds(predictions.drop("label"), thresholds, precision)


def apply_language_classifier(docs: DataFrame, model_folder: str) -> DataFrame:
    """Return (doc_id, lang_pred, score, threshold, accepted) using the model saved by `identify_languages`.

    This runs inference only, so the documents do not need a `lang` column.
    """
    stored_model = StoredModel.live_in(docs.sparkSession, model_folder)
    model_settings = stored_model.settings(_ModelSettings)
    classifier = SubwordClassifier.restore(
        list(model_settings.languages), model_settings.subwords, stored_model.weights()
    )
    predictions = _predict_languages(
        docs.select(doc_id(), sanitized_text()), classifier
    )
    return _apply_thresholds(
        predictions,
        Lookup(stored_model.thresholds(), ["lang_pred"]),
        model_settings.precision,
    )


def _predict_languages(texts: DataFrame, classifier: SubwordClassifier) -> DataFrame:
    broadcast = BroadcastModel(texts.sparkSession, classifier)
    predictions = map_texts(
        texts,
        lambda batch: broadcast.value.predict(batch),
        "lang_pred string, score double",
    )
    return stage_with_small_batches(predictions)


def _apply_thresholds(
    predictions: DataFrame, thresholds: Lookup, precision: float
) -> DataFrame:
    threshold = F.coalesce("threshold", F.lit(precision))
    return thresholds.join(predictions).withColumns(
        {"threshold": threshold, "accepted": F.col("score") >= threshold}
    )


def _words(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.utf8_lower(texts), split_marks=True)


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\p{L}")


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)
