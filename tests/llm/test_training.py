"""Tests for size-limited sampling and threshold calibration."""

from collections import Counter

from rentframe.llm.training import SampleLimits, calibrate_thresholds, draw_sample
from rentframe.sources.tables import create_small_table


def test_sample_respects_limits_without_truncation_and_oversamples_rare_labels(spark):
    def build_sample(num_partitions, limits):
        df = spark.range(0, 5000, numPartitions=num_partitions).selectExpr(
            "id AS doc_id",
            "lpad(id, 100, 'x') AS text",
            "IF(id % 100 = 0, 'rare', 'common') AS label",
        )
        return draw_sample(df.drop("label"), df.drop("text"), limits, seed=0)

    row_limited = build_sample(1, SampleLimits(200, 10**6))
    byte_limited = build_sample(5, SampleLimits(1000, 20_050))
    assert len(row_limited.rows) == 200 and row_limited.rows == byte_limited.rows
    assert {len(text) for text in row_limited.rows["text"].to_pylist()} == {100}
    assert Counter(row_limited.rows["label"].to_pylist())["rare"] >= 8


def test_calibrates_threshold_per_group(spark):
    expected_thresholds = {"lenient": 0.8, "strict": 0.2, None: 0.5}
    scores = [(step + 0.5) / 1000 for step in range(1000)]
    rows = [
        (group, score, score >= threshold)
        for group, threshold in expected_thresholds.items()
        for score in scores
    ]
    outcomes_df = create_small_table(
        spark,
        [*rows, ("scarce", 0.1, True)],
        "lang string, score double, positive boolean",
    )
    assert dict(
        calibrate_thresholds(outcomes_df, "lang", 0.5).collect()
    ) == expected_thresholds | {"scarce": 0.5}
