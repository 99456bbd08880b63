"""Shared text classifier utilities: size-limited training samples and threshold calibration on held-out labels."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentframe.operators.joins import Lookup
from rentframe.sources.tables import create_small_table
from rentframe.sources.workspace import staged

# One fold of the labelled documents is always held out, so that even a small table has calibration data.
_CALIBRATION_FOLDS = 8

_SCORE_STEPS = 100

# Regularisation strength: the number of documents needed to justify moving a threshold from 0 to 1.
_THRESHOLD_INERTIA = 10


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text bytes of a training sample. Texts are never truncated."""

    rows: int
    text_bytes: int


@dataclass(frozen=True)
class TrainingSample:
    """Distinct, shuffled (text, label) `rows` and the ids of their source documents."""

    rows: pa.RecordBatch
    doc_ids: Lookup

    def left_out(self, docs: DataFrame) -> DataFrame:
        """Return the held-out rows, whose `doc_id` is not in the training sample."""
        return self.doc_ids.join(docs, "left_anti")


def draw_sample(
    texts: DataFrame, labels: DataFrame, limits: SampleLimits, seed: int
) -> TrainingSample:
    """Draw a deterministic sample of the `texts` (doc_id, text) that have `labels` (doc_id, label).

    Each label is sampled in proportion to the square root of its frequency, so that rare labels are learned too.
    Only the sampled ids are broadcast, and only their texts are transferred.
    """
    is_training = F.pmod(F.xxhash64("doc_id"), F.lit(_CALIBRATION_FOLDS)) != 0
    eligible = (
        labels.where(is_training)
        .distinct()
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    frequencies = Lookup(
        eligible.groupBy("label").agg(F.sqrt(F.count("*")).alias("scale")), ["label"]
    )
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1) / float(
        1 << 63
    )
    ranked = frequencies.join(eligible).select(
        "doc_id", "label", (uniform * F.col("scale")).alias("priority")
    )
    # Prefilter to about twice the sample size. Without this cutoff, every task would emit a full sample of its own.
    cutoff = 2 * limits.rows / (frequencies.measure(F.sum("scale"))[0] or 1)
    sort_keys = ["priority", "doc_id", "label"]
    sampled = ranked.where(F.col("priority") <= cutoff).orderBy(sort_keys)
    candidates = staged(
        Lookup(sampled.limit(limits.rows), ["doc_id"]).join(texts, "inner")
    )
    sizes = candidates.groupBy(sort_keys).agg(
        F.sum(F.octet_length("text")), F.count("*")
    )
    selected_ids = []
    bytes_left = limits.text_bytes
    rows_left = limits.rows
    for _, doc_id, _, n_bytes, n_rows in sorted(sizes.collect()):
        if n_bytes <= bytes_left and n_rows <= rows_left:
            selected_ids.append([doc_id])
            bytes_left = bytes_left - n_bytes
            rows_left = rows_left - n_rows
    doc_ids = Lookup(
        create_small_table(texts.sparkSession, selected_ids, "doc_id long"),
        ["doc_id"],
        known_small=True,
    )
    examples = _shuffled(
        doc_ids.join(candidates, "left_semi").select("text", "label").distinct()
    )
    # Shuffling made two copies of the sample, whose memory Arrow would otherwise retain throughout training.
    pa.default_memory_pool().release_unused()
    return TrainingSample(examples, doc_ids)


def calibrate_thresholds(
    outcomes: DataFrame, group_col: str, precision: float
) -> DataFrame:
    """Return (`group_col`, threshold): the `score` from which each group's rows are `positive` with this precision.

    The threshold maximises positives - `precision` * rows, counted at or above it. A group with few outcomes
    stays near `precision` itself, which is the optimal threshold for perfectly calibrated scores.
    """
    histogram = outcomes.groupBy(
        group_col, F.floor(F.col("score") * _SCORE_STEPS).alias("step")
    ).agg(F.count("*").alias("rows"), F.count_if("positive").alias("positives"))
    grid = (
        histogram.select(group_col)
        .distinct()
        .withColumn("step", F.expr(f"explode(sequence(1, {_SCORE_STEPS}))"))
    )
    window = Window.partitionBy(group_col).orderBy(F.desc("step"))
    threshold = F.col("step") / _SCORE_STEPS
    gain = F.zeroifnull(
        F.sum("positives").over(window) - precision * F.sum("rows").over(window)
    )
    return (
        histogram.unionByName(grid, allowMissingColumns=True)
        .where("step > 0")
        .withColumn("merit", gain - _THRESHOLD_INERTIA * F.abs(threshold - precision))
        .groupBy(group_col)
        .agg(F.max_by(threshold, F.struct("merit", "step")).alias("threshold"))
    )


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015) for one array of weights, which it updates in place."""

    def __init__(self, weights: np.ndarray):
        self._weights = weights
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one gradient update to the weights."""
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.001 * (np.square(gradient) - self._square)
        scale = np.sqrt(self._square / (1 - 0.999**self._steps)) + 1e-8
        self._weights -= learning_rate * self._mean / (1 - 0.9**self._steps) / scale


def _shuffled(examples: DataFrame) -> pa.RecordBatch:
    """Collect the examples in hash order, which is independent of partitioning."""
    table = (
        examples.withColumn("draw", F.xxhash64(*examples.columns))
        .toArrow()
        .sort_by("draw")
    )
    return pa.record_batch(
        {name: table[name].combine_chunks() for name in examples.columns}
    )
