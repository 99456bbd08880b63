"""Select high-quality documents by importance resampling (based on Xie et al., 2023).

Two generative models over hashed unigrams and bigrams are fitted: one on the target set of known high-quality
documents, and one on the whole raw corpus. A document's importance weight is the ratio of its probabilities
under the two. Adding Gumbel noise to the log weights and keeping the top k samples k documents without
replacement, in proportion to their weights.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from rentframe.llm.batches import (
    SMALL_ARROW_BATCH_CONF,
    BroadcastModel,
    doc_id,
    map_texts,
    split_batch,
    stage_with_small_batches,
    text_hash,
    sanitized_text,
)
from rentframe.llm.model_store import StoredModel, store_model
from rentframe.llm.words import hashes_to_buckets, extend_hashes, list_sums, split_words
from rentframe.operators.joins import Lookup
from rentframe.operators.quantiles import GroupedValues
from rentframe.session import default_settings

# Sentinel hashes for the start of a text and a consecutive repeated word. The space avoids collisions with real words.
_START, _DITTO = (np.uint64(xxh3_64_intdigest(name)) for name in (b" start", b" ditto"))

# Pseudo-count that smooths each bucket of the target model towards the raw model.
_SMOOTHING = 200.0


@dataclass(frozen=True)
class _ModelSettings:
    bucket_bits: int
    seed: int


def resample_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    keep: int | None = None,
    bucket_bits: int = 16,
    seed: int = 0,
    model_folder: str | None = None,
) -> DataFrame:
    """Return (doc_id, text_hash, n_tokens, log_weight, key, kept) per row. `key` is the log weight plus Gumbel noise.

    The target set is the documents labelled 1 in `labels` (doc_id, quality). Both models are fitted without sampling.
    The `keep` rows with the highest keys are kept, plus any ties at the cutoff, such as duplicate rows. `keep`
    defaults to the number of high-quality documents estimated from the 0 and 1 labels, so that low-quality ones are
    excluded; if the target set is empty, the default keeps every row. A null or empty text has log weight 0.

    If `model_folder` is set, the log ratios and the cutoff key are saved there for `apply_quality_model`.
    """
    target_labels = (
        labels.where("int(quality) IN (0, 1)")
        .groupBy(doc_id())
        .agg(F.expr("max(int(quality)) = 1 AS is_target"))
    )
    label_lookup = Lookup(target_labels, ["doc_id"])
    settings = _ModelSettings(bucket_bits, seed)
    log_ratios = _compute_log_ratios(
        label_lookup.join(docs.select(doc_id(), sanitized_text())), bucket_bits
    )
    scored_docs = _compute_sampling_keys(docs, log_ratios, settings)
    cutoff = _compute_cutoff(
        scored_docs,
        (
            _estimate_good_row_count(label_lookup.join(scored_docs))
            if keep is None
            else keep
        ),
    )
    if model_folder:
        store_model(
            docs.sparkSession,
            model_folder,
            settings,
            {"log_ratios": log_ratios, "cutoff": np.array(cutoff)},
        )
    return scored_docs.withColumn("kept", F.col("key") >= cutoff)


def apply_quality_model(docs: DataFrame, model_folder: str) -> DataFrame:
    """Score documents with a model saved by `resample_by_quality` and return the same columns.

    A row is kept if its key reaches the saved cutoff, regardless of the other rows in its batch.
    """
    stored_model = StoredModel.live_in(docs.sparkSession, model_folder)
    weights = stored_model.weights()
    scored_docs = _compute_sampling_keys(
        docs, weights["log_ratios"], stored_model.settings(_ModelSettings)
    )
    return scored_docs.withColumn("kept", F.col("key") >= float(weights["cutoff"]))


def _compute_sampling_keys(
    docs: DataFrame, log_ratios: np.ndarray, settings: _ModelSettings
) -> DataFrame:
    broadcast_ratios = BroadcastModel(docs.sparkSession, log_ratios)
    bits = settings.bucket_bits

    def compute_log_weights(texts: pa.Array) -> list[np.ndarray]:
        buckets, offsets = _hash_features(texts, bits)
        return [
            np.diff(offsets),
            list_sums(broadcast_ratios.value.take(buckets).sum(axis=0), offsets),
        ]

    weighted_docs = map_texts(
        docs.select(doc_id(), text_hash(), sanitized_text()),
        compute_log_weights,
        "n_tokens long, log_weight double",
    )
    return stage_with_small_batches(
        weighted_docs.withColumn(
            "key", F.col("log_weight") + _gumbel_noise(settings.seed)
        )
    )


def _hash_features(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each token and of the bigram ending at it, and the token offsets of the texts.

    Case and punctuation are preserved because they are strong quality signals. A word that repeats the previous
    one is replaced with a sentinel, so repetition has the same weight whichever word is repeated.
    """
    words = split_words(texts, split_marks=True)
    tokens = words.vocabulary_hashes()[words.indices]
    text_starts = words.bounds[words.bounds < len(words.indices)]

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[text_starts] = _START
        return shifted

    tokens[tokens == lag(tokens)] = _DITTO
    return (
        np.stack(
            [
                hashes_to_buckets(tokens, bits),
                hashes_to_buckets(extend_hashes(lag(tokens), tokens), bits),
            ]
        ),
        words.bounds,
    )


def _count_features(
    batches: Iterator[pa.RecordBatch], bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield the (bucket, raw, target) feature counts for one partition."""
    raw_counts, target_counts = np.zeros((2, 1 << bits), np.int64)
    for batch in batches:
        for sub_batch in split_batch(batch, "text"):
            buckets, offsets = _hash_features(sub_batch["text"], bits)
            is_target = (
                sub_batch["is_target"].fill_null(False).to_numpy(zero_copy_only=False)
            )
            raw_counts += np.bincount(buckets.ravel(), minlength=len(raw_counts))
            target_counts += np.bincount(
                buckets[:, np.repeat(is_target, np.diff(offsets))].ravel(),
                minlength=len(raw_counts),
            )
    nonzero_buckets = np.flatnonzero(raw_counts)
    yield pa.record_batch(
        {
            "bucket": nonzero_buckets,
            "raw": raw_counts[nonzero_buckets],
            "target": target_counts[nonzero_buckets],
        }
    )


def _compute_log_ratios(labelled_docs: DataFrame, bits: int) -> np.ndarray:
    """Return ln(target probability / raw probability) for each bucket."""
    partial_counts = labelled_docs.mapInArrow(
        partial(_count_features, bits=bits), "bucket long, raw long, target long"
    )
    with default_settings(labelled_docs.sparkSession, SMALL_ARROW_BATCH_CONF):
        bucket_totals = (
            partial_counts.groupBy("bucket")
            .agg(F.sum("raw"), F.sum("target"))
            .toArrow()
        )
    buckets, raw_counts, target_counts = (
        values.to_numpy() for values in bucket_totals.sort_by("bucket").columns
    )
    log_ratios = np.zeros(1 << bits)
    if target_counts.sum():
        raw_model = raw_counts / raw_counts.sum()
        target_model = (
            raw_model
            * (target_counts + _SMOOTHING)
            / (raw_model * target_counts.sum() + _SMOOTHING)
        )
        log_ratios[buckets] = np.log(target_model / target_model.sum() / raw_model)
    return log_ratios


def _estimate_good_row_count(scored_docs: DataFrame) -> int:
    """Estimate the number of high-quality rows, stratifying by log weight on a log2 scale.

    Nearly every stratum is all high or all low quality, so this is far more accurate than the overall positive rate.
    A stratum without labels optimistically inherits the rate of the one above it.
    """
    stratum = F.floor(F.signum("log_weight") * F.log2(1 + F.abs("log_weight")))
    strata = (
        scored_docs.groupBy(stratum)
        .agg(F.count("*"), F.count("is_target"), F.count_if("is_target"))
        .collect()
    )
    has_target = any(num_positive for *_, num_positive in strata)
    positive_rate = 1.0
    estimate = 0.0
    for _, num_rows, num_labelled, num_positive in sorted(strata, reverse=True):
        positive_rate = (
            num_positive / num_labelled
            if num_labelled and has_target
            else positive_rate
        )
        estimate += num_rows * positive_rate
    return math.ceil(estimate)


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from a hash of the row, so it is deterministic across task retries."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text_hash"), 12) + 0.5
    ) / float(1 << 52)
    return -F.log(-F.log(uniform))


def _compute_cutoff(scored_docs: DataFrame, keep: int) -> float:
    """Return the cutoff between the top `keep` keys and the rest, using an exact quantile to avoid a global sort."""
    if keep >= (num_rows := scored_docs.count()):
        return -math.inf
    if keep <= 0:
        return math.inf
    quantiles = GroupedValues.of_columns(scored_docs, ["key"]).quantiles(
        {"cutoff": (num_rows - keep - 0.5) / (num_rows - 1)}
    )
    return quantiles.first().cutoff
