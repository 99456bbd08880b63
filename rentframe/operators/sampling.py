"""Deterministic sampling with an exact sample size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentframe.functions.names import columns
from rentframe.operators.ordering import group_rows_per_task, with_position
from rentframe.sources.workspace import checkpoint

_DIGEST_SPACE_SIZE = 16**32


def sample_rows(
    df: DataFrame, keys: Sequence[str], size: int | None, seed: int = 42
) -> DataFrame:
    """Sample exactly `size` rows without replacement, or return all rows if `size` is None, 0 or too large.

    Selects the rows with the lowest MD5 digests of the seed and keys, so the result is independent of partitioning.
    """
    if not size or size >= (n_rows := df.count()):
        return df
    digest = F.md5(
        F.concat_ws(
            ":", F.lit(str(seed)), *[key.cast("string") for key in columns(keys)]
        )
    )
    hashed_df = df.withColumn("_digest", digest)
    sort_cols = columns(["_digest", *keys])
    rows_per_task = group_rows_per_task(df.sparkSession)
    if n_rows > rows_per_task:
        hashed_df = _prefilter_by_digest(hashed_df, n_rows, size)
    if size <= rows_per_task:
        return hashed_df.orderBy(sort_cols).limit(size).drop("_digest")
    # Avoid limit(), which would send the entire sample through a single task.
    nested_df = hashed_df.select(
        F.lit(0).alias("whole"),
        F.struct(sort_cols).alias("rank"),
        F.struct("*").alias("row"),
    )
    ranked_df = with_position(nested_df, ["whole"], [F.col("rank")])
    return ranked_df.where(F.col("position") <= size).select("row.*").drop("_digest")


def _prefilter_by_digest(hashed_df: DataFrame, n_rows: int, size: int) -> DataFrame:
    """Filter to a small set of candidate rows that is guaranteed to contain the sample.

    Without this, every task would send `size` rows to the final task. Digests are uniformly distributed, so a
    threshold targeting twice the sample size almost always keeps enough rows. If not, the input is returned as is.
    """
    threshold = min(
        _DIGEST_SPACE_SIZE * (2 * size + 100) // n_rows, _DIGEST_SPACE_SIZE - 1
    )
    candidates_df = checkpoint(hashed_df.where(F.col("_digest") <= f"{threshold:032x}"))
    return candidates_df if candidates_df.count() >= size else hashed_df
