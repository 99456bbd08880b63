"""Pack training rows into small matrices for iterative fitting.

All rows in a block have the same `categories`, so Spark reads, joins and groups just one row per block. The
arithmetic on the packed rows takes one matrix product per batch of blocks.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spark reads thousands of blocks at a time, so each is limited to a few kilobytes.
_VALUES_PER_BLOCK = 512


def pack_row_blocks(df: DataFrame, n_terms: int, n_columns: int) -> DataFrame:
    """Return (categories, block), packing each row's `vector` into a binary block of doubles without a shuffle."""
    size = n_terms + 2
    rows_per_block = max(_VALUES_PER_BLOCK // size, 1)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            encoded = (
                batch["categories"].flatten().dictionary_encode(null_encoding="encode")
            )
            codes = encoded.indices.to_numpy().reshape(len(batch), n_columns)
            order = np.lexsort([np.arange(len(batch)), *codes.T])
            is_new_cell = np.diff(codes[order], axis=0, prepend=-1).any(axis=1)
            starts = np.flatnonzero(
                is_new_cell | (np.arange(len(batch)) % rows_per_block == 0)
            )
            vectors = batch["vector"].flatten().to_numpy().reshape(-1, size)[order]
            blocks = pa.array(
                [block.tobytes() for block in np.split(vectors, starts[1:])],
                pa.binary(),
            )
            yield pa.record_batch(
                [batch["categories"].take(order[starts]), blocks],
                ["categories", "block"],
            )

    return df.select("categories", "vector").mapInArrow(
        pack_batches, "categories array<string>, block binary"
    )


def huber_matrix_rows(
    blocks: DataFrame, n_terms: int, coefficients: Sequence[float], threshold: float
) -> DataFrame:
    """Return (categories, i, n, row): row `i` of the weighted Gram matrix, with row 0 grouped by `categories`.

    Each training row has weight min(1, `threshold` / |residual|), with the residual computed from `coefficients`
    and its block's `_effects`. Without coefficients, all weights are 1.
    """
    size = n_terms + 2
    residual_coefs = np.array([*coefficients, -1.0])

    def to_record_batch(
        categories: pa.Array, i: np.ndarray, n: np.ndarray, rows: np.ndarray
    ) -> pa.RecordBatch:
        lists = pa.ListArray.from_arrays(
            np.arange(0, rows.size + 1, size, dtype=np.int32), rows.ravel()
        )
        return pa.record_batch(
            {"categories": categories, "i": i.astype(np.int32), "n": n, "row": lists}
        )

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            packed, categories = batch["block"].to_pylist(), batch["categories"]
            counts = np.array([len(block) for block in packed]) // (8 * size)
            vectors = weighted = np.frombuffer(b"".join(packed)).reshape(-1, size)
            if coefficients:
                abs_residuals = np.abs(
                    vectors @ residual_coefs
                    + np.repeat(batch["_effects"].to_numpy(), counts)
                )
                weighted = (
                    vectors
                    * (threshold / np.maximum(abs_residuals, threshold))[:, None]
                )
            block_sums = np.add.reduceat(weighted, np.cumsum(counts) - counts)
            indices = np.arange(1, size)
            yield to_record_batch(categories, np.zeros(len(batch)), counts, block_sums)
            null_keys = pa.nulls(len(indices), categories.type)
            yield to_record_batch(
                null_keys,
                indices,
                np.full(len(indices), len(vectors)),
                (weighted.T @ vectors)[1:],
            )

    partial_sums = blocks.mapInArrow(
        aggregate_batches,
        "categories array<string>, i int, n bigint, row array<double>",
    )
    sums_sql = ", ".join(f"sum(get(row, {position}))" for position in range(size))
    return partial_sums.groupBy("categories", "i").agg(
        F.sum("n").alias("n"), F.expr(f"array({sums_sql}) AS row")
    )
