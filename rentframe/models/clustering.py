"""K-means with restarts and stable cluster ids."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentframe.functions.numbers import number
from rentframe.sources.workspace import checkpoint

# A run has converged once no centre moves further than this. Each iteration lowers the inertia, so runs terminate.
_TOLERANCE = 1e-5


def with_clusters(
    df: DataFrame,
    feature_cols: Sequence[str],
    clusters: int,
    restarts: int = 24,
    seeding_rows: int = 5_000,
) -> DataFrame:
    """Add a 1-based `cluster` id, ordered by the centres' coordinate sums. Features must be finite and are not scaled.

    K-means can converge to a poor local optimum, so the run with the lowest inertia is chosen from several restarts.
    Runs are initialised from at most `seeding_rows` distinct vectors and then share each full scan, with the run as
    a grouping key. With fewer distinct vectors than `clusters`, each vector gets its own cluster.
    """
    rows = checkpoint(
        df.withColumn("_vector", F.array(*[number(name) for name in feature_cols]))
    )
    sample = (
        rows.groupBy("_vector")
        .count()
        .orderBy(F.xxhash64("_vector"))
        .limit(seeding_rows)
        .collect()
    )
    if not sample:
        return rows.withColumn("cluster", F.lit(None).cast("int")).drop("_vector")
    vectors, weights = (np.array(values, float) for values in zip(*sample, strict=True))
    initial_centres = [
        _initialize_centres(vectors, weights, min(clusters, len(sample)), seed)
        for seed in range(restarts)
    ]
    centres = _sort_centres(_fit_best_centres(rows, np.unique(initial_centres, axis=0)))
    return rows.withColumn(
        "cluster", _nearest_centre(F.lit(centres.tolist())).centre + 1
    ).drop("_vector")


def _initialize_centres(
    vectors: np.ndarray, weights: np.ndarray, clusters: int, seed: int
) -> np.ndarray:
    """Compute initial centres by running k-means++ and Lloyd's algorithm on a weighted sample."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return np.square(vectors[:, None] - centres).sum(axis=2)

    rng, centres, sampling_weights = np.random.default_rng(seed), vectors[:0], weights
    for _ in range(clusters):
        centres = np.vstack(
            [centres, rng.choice(vectors, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centres).min(axis=1)
    while True:
        membership = (
            squared_distances(centres).argmin(axis=1) == np.arange(clusters)[:, None]
        ) * weights
        sizes = membership.sum(axis=1, keepdims=True)
        prev_centres, centres = centres, np.divide(
            membership @ vectors, sizes, out=centres.copy(), where=sizes > 0
        )
        if np.abs(centres - prev_centres).max() <= _TOLERANCE:
            return _sort_centres(centres)


def _fit_best_centres(df: DataFrame, run_centres: np.ndarray) -> np.ndarray:
    """Iterate all runs to convergence and return the centres of the best run's non-empty clusters."""
    mean = F.array(
        *[F.avg(F.get("_vector", axis)) for axis in range(run_centres.shape[2])]
    )
    while True:
        exploded = df.select(
            "_vector", F.posexplode(F.lit(run_centres.tolist())).alias("run", "centres")
        )
        assigned = exploded.select(
            "_vector", "run", F.inline(F.array(_nearest_centre(F.col("centres"))))
        )
        prev_centres = run_centres.copy()
        inertias = np.full(run_centres.shape[:2], np.nan)
        for run, cluster, new_centre, inertia in (
            assigned.groupBy("run", "centre").agg(mean, F.sum("square")).collect()
        ):
            run_centres[run, cluster], inertias[run, cluster] = new_centre, inertia
        if not np.abs(run_centres - prev_centres).max() > _TOLERANCE:
            best_run = np.nansum(inertias, axis=1).argmin()
            return run_centres[best_run, ~np.isnan(inertias[best_run])]


def _nearest_centre(centres: Column) -> Column:
    """Return a struct of the squared distance from `_vector` to the nearest centre and that centre's index."""

    def distance_with_index(centre: Column, index: Column) -> Column:
        squares = F.zip_with(centre, "_vector", lambda a, b: (a - b) * (a - b))
        return F.struct(
            F.aggregate(squares, F.lit(0.0), lambda acc, x: acc + x).alias("square"),
            index.alias("centre"),
        )

    return F.array_min(F.transform(centres, distance_with_index))


def _sort_centres(centres: np.ndarray) -> np.ndarray:
    return centres[np.argsort(centres.sum(axis=1))]
