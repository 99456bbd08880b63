"""Per-group statistics for histograms, density curves and box plots, computed from `GroupedValues`.

values = GroupedValues.of_columns(df, ["surface", "price"])
histogram(values), density_curve(values), box_stats(values)
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentframe.functions.names import columns, require_columns
from rentframe.functions.numbers import clip, total
from rentframe.functions.planning import pushdown_barrier
from rentframe.operators.joins import Lookup, shuffle_partitions
from rentframe.operators.quantiles import QUARTILES, GroupedValues

DENSITY_POINTS = 200
WHISKER_IQR_MULTIPLIER = 1.5

# Prevents floating-point error from assigning a value on a bin edge to the previous bin.
_EDGE_TOLERANCE = 1e-9

# Densities below this fraction of the curve's peak are reported as zero.
_NEGLIGIBLE_DENSITY = 1e-12

# Kernel cutoff in bandwidths. Beyond it the kernel is below 1e-48, too small to affect any reported digit.
_KERNEL_RADIUS = 15

# At this grid resolution, the binning error of a kernel stays below 1% even in the far tails.
_NODES_PER_BANDWIDTH = 32

_IS_OUTLIER = "value < fence_low OR value > fence_high"


@dataclass(frozen=True)
class View:
    """A transform for plotted values: optional clipping to a quantile range, followed by optional ln(1 + x)."""

    clip: tuple[float, float] | None = None
    log: bool = False


def apply_transforms(
    values: GroupedValues, transforms: Mapping[str, View]
) -> GroupedValues:
    """Apply each transform and add its name as the grouping key `variant`. Clipping does not drop values."""
    quantiles, exprs = {}, []
    for index, transform in enumerate(transforms.values()):
        value = F.col("value")
        if transform.clip:
            bound_cols = f"_lower{index}", f"_upper{index}"
            quantiles.update(zip(bound_cols, transform.clip, strict=True))
            value = clip(value, *columns(bound_cols))
        exprs.append(F.log1p(value) if transform.log else value)
    df = (
        values.per_group(values.unlabelled_quantiles(quantiles)).join(values.rows)
        if quantiles
        else values.rows
    )
    variants_df = df.select(
        *columns(values.keys),
        "weight",
        F.posexplode(F.array(*exprs)).alias("variant", "value"),
    )
    return GroupedValues(
        variants_df,
        [*values.keys, "variant"],
        values.labels | {"variant": list(transforms)},
    )


def group_by_flag_state(
    df: DataFrame, flags: Sequence[str], value: Column, by: Sequence[str] = ()
) -> GroupedValues:
    """Unpivot the boolean `flags` columns and group `value` by `by`, `column_name` and `state`.

    `state` is True, False or Unknown (for null).
    """
    require_columns(df, flags)
    flag_values = F.array(*columns(flags)).cast("array<int>")
    unpivoted_df = (
        df.withColumn("value", pushdown_barrier(value))
        .select(
            *columns(by),
            "value",
            F.posexplode(flag_values).alias("column_name", "_answer"),
        )
        .withColumn("state", F.expr("ifnull(_answer, 2)"))
    )
    labels = {"column_name": flags, "state": ["False", "True", "Unknown"]}
    return GroupedValues(unpivoted_df, [*by, *labels], labels)


def histogram(values: GroupedValues, bins: int | None = None) -> DataFrame:
    """Return (*keys, bin, bin_lower, bin_upper, n, mean) for equal-width bins from min to max, including empty bins.

    The default bin count is the larger of the Sturges and Freedman-Diaconis estimates, with the latter capped
    at 2 * sqrt(n). A constant group gets a single bin of width 1.
    """
    if bins is not None and bins < 1:
        raise ValueError("A histogram needs at least one bin")
    keys = columns(values.keys)
    layout = values.per_group(_bin_layout(values, bins))
    bin_index_sql = f"int(least(floor((value - start) * bins / (stop - start) + {_EDGE_TOLERANCE}), bins - 1))"
    bin_counts_df = (
        layout.join(values.rows, "inner")
        .groupBy(*keys, F.expr(bin_index_sql).alias("bin"))
        .agg(F.expr("sum(weight) AS n"), F.expr("sum(weight * value) AS mass"))
    )
    all_bins_df = layout.table.withColumn(
        "bin", F.expr("explode(sequence(0, bins - 1))")
    )
    group_window = Window.partitionBy(keys)
    return (
        bin_counts_df.unionByName(all_bins_df, allowMissingColumns=True)
        .repartition(*keys)
        .groupBy(*keys, "bin")
        .agg(
            F.max(_linspace_point("bin", "bins")).alias("bin_lower"),
            F.max(_linspace_point("bin + 1", "bins")).alias("bin_upper"),
            total(F.col("n")).alias("n"),
            F.sum("mass").alias("mass"),
        )
        .withColumn(
            "mean", F.sum("mass").over(group_window) / F.sum("n").over(group_window)
        )
        .drop("mass")
        .transform(values.labelled)
    )


def density_curve(
    values: GroupedValues, points: int = DENSITY_POINTS, counted: bool = False
) -> DataFrame:
    """Return (*keys, point, x, density): a Gaussian kernel density estimate on a uniform grid from min to max.

    The bandwidth follows Scott's rule. Groups with fewer than two distinct values are omitted. Duplicate values
    are aggregated into one weighted kernel; set `counted` to skip this step for pre-aggregated input.
    """
    centres_df = values.rows
    if not counted:
        centres_df = centres_df.groupBy(*columns(values.keys), "value").agg(
            F.sum("weight").alias("weight")
        )
    return _sum_kernels(values, centres_df, _curve_parameters(values), points)


def density_over_histogram(values: GroupedValues) -> DataFrame:
    """Return `density_curve` with a `height` column scaled to the counts of the default `histogram`."""
    scales_df = _bin_layout(values).select(
        *columns(values.keys), F.expr("size * (stop - start) / bins AS scale")
    )
    density_df = values.per_group(values.labelled(scales_df)).join(
        density_curve(values)
    )
    return density_df.withColumn("height", F.expr("density * scale")).drop("scale")


def approx_density_curve(
    values: GroupedValues, points: int = DENSITY_POINTS
) -> DataFrame:
    """Approximate `density_curve` to within 1% of each curve's peak, at a cost independent of cardinality.

    Linear binning splits each value's weight between its two nearest grid nodes, which become the kernel centres.
    """
    params = _curve_parameters(values)
    keys = columns(values.keys)
    spacing = f"(bandwidth / {_NODES_PER_BANDWIDTH})"
    nodes_df = (
        params.join(values.rows, "inner")
        .withColumn("at", F.expr(f"(value - start) / {spacing}"))
        .groupBy(*keys, "start", "bandwidth", F.expr("floor(at) AS below"))
        .agg(
            F.expr("sum(weight) AS both"),
            F.expr("sum(weight * (at - floor(at))) AS upper"),
        )
        .selectExpr(
            "*", "stack(2, below, both - upper, below + 1, upper) AS (node, weight)"
        )
        .select(*keys, F.expr(f"start + node * {spacing} AS value"), "weight")
    )
    return _sum_kernels(values, nodes_df, params, points)


def iqr_fences(values: GroupedValues, at_least: int = 1) -> DataFrame:
    """Return the count, quartiles and 1.5 * IQR fences for each group with `at_least` or more values."""
    return values.labelled(_compute_iqr_fences(values, at_least))


def box_stats(values: GroupedValues) -> DataFrame:
    """Return box plot statistics as (*keys, n, q1, median, q3, whisker_low, whisker_high, n_outliers).

    A whisker ends at the most extreme value within its fence, and never inside the box.
    """
    return (
        values.per_group(_compute_iqr_fences(values))
        .join(values.rows, "inner")
        .groupBy(columns(values.keys))
        .agg(
            *[F.first(name).alias(name) for name in ("n", *QUARTILES)],
            F.expr(
                "least(first(q1), min(IF(value >= fence_low, value, NULL))) AS whisker_low"
            ),
            F.expr(
                "greatest(first(q3), max(IF(value <= fence_high, value, NULL))) AS whisker_high"
            ),
            F.expr(f"sum(IF({_IS_OUTLIER}, weight, 0)) AS n_outliers"),
        )
        .transform(values.labelled)
    )


def box_outliers(values: GroupedValues) -> DataFrame:
    """Return (*keys, value, n): each distinct value beyond the whiskers and its count."""
    outliers_df = values.per_group(_compute_iqr_fences(values)).join(
        values.rows, "inner", F.expr(_IS_OUTLIER)
    )
    return values.labelled(
        outliers_df.groupBy(*columns(values.keys), "value").agg(
            F.sum("weight").alias("n")
        )
    )


def _bin_layout(values: GroupedValues, bins: int | None = None) -> DataFrame:
    """Return each group's `size`, histogram range (`start`, `stop`) and number of `bins`."""
    freedman_diaconis_sql = "try_divide((high - low) * cbrt(n), 2 * (q3 - q1))"
    auto_bins_sql = (
        f"ceil(greatest(log2(n) + 1, least({freedman_diaconis_sql}, 2 * sqrt(n))))"
    )
    return values.unlabelled_quantiles(
        {"low": 0, "q1": 0.25, "q3": 0.75, "high": 1}
    ).select(
        *columns(values.keys),
        F.expr("n AS size"),
        F.expr("IF(low = high, low - 0.5D, low) AS start"),
        F.expr("IF(low = high, high + 0.5D, high) AS stop"),
        F.expr(f"int(IF(low = high, 1, {bins or auto_bins_sql})) AS bins"),
    )


def _compute_iqr_fences(values: GroupedValues, at_least: int = 1) -> DataFrame:
    offset_sql = f"{WHISKER_IQR_MULTIPLIER}D * (q3 - q1)"
    quartiles_df = values.unlabelled_quantiles(QUARTILES, at_least)
    return quartiles_df.selectExpr(
        "*", f"q1 - {offset_sql} AS fence_low", f"q3 + {offset_sql} AS fence_high"
    )


def _linspace_point(step: str, n_steps: str) -> Column:
    """Return the position after `step` of `n_steps` equal steps from `start`. The endpoint is exactly `stop`."""
    return F.expr(
        f"IF({step} = {n_steps}, stop, start + ({step}) * (stop - start) / ({n_steps}))"
    )


def _curve_parameters(values: GroupedValues) -> Lookup:
    """Return a lookup of the value range and bandwidth for each non-constant group."""
    moments_df = values.moments().withColumnsRenamed(
        {"min_value": "start", "max_value": "stop"}
    )
    return values.per_group(
        moments_df.where("start < stop").withColumn(
            "bandwidth", F.expr("std * pow(n, -0.2D)")
        )
    )


def _sum_kernels(
    values: GroupedValues, centres_df: DataFrame, params: Lookup, points: int
) -> DataFrame:
    """Sum the weighted kernels at each evaluation point, truncating each kernel at its cutoff radius."""
    if points < 2:
        raise ValueError("A curve needs at least two points")
    keys = columns(values.keys)
    last_index = points - 1
    first_point, last_point = (
        f"(value {sign} {_KERNEL_RADIUS} * bandwidth - start) * {last_index} / (stop - start)"
        for sign in "-+"
    )
    support_sql = f"sequence(int(greatest(floor({first_point}), 0)), int(least(ceil({last_point}), {last_index})))"
    # The centres are small but compute-heavy, so they must not be coalesced into a few partitions. Clipping can
    # skew them towards a single value, so salt with the input partition id.
    salted_df = centres_df.repartition(
        shuffle_partitions(centres_df.sparkSession), "value", F.spark_partition_id()
    )
    support_df = params.join(salted_df, "inner").withColumn(
        "point", F.explode(F.expr(support_sql))
    )
    all_points_df = params.table.withColumn(
        "point", F.expr(f"explode(sequence(0, {last_index}))")
    )
    heights_df = (
        support_df.unionByName(all_points_df, allowMissingColumns=True)
        .withColumn("x", _linspace_point("point", str(last_index)))
        .withColumn("z", F.expr("(x - value) / bandwidth"))
        .select(
            *keys,
            "point",
            "x",
            F.expr("weight * exp(-z * z / 2) / (n * bandwidth) AS height"),
        )
        .groupBy(*keys, "point")
        .agg(F.max("x").alias("x"), total(F.col("height")).alias("height"))
    )
    meets_threshold = (
        F.col("height")
        >= F.max("height").over(Window.partitionBy(keys)) * _NEGLIGIBLE_DENSITY
    )
    density = F.when(
        meets_threshold, F.col("height") / math.sqrt(2 * math.pi)
    ).otherwise(0.0)
    return values.labelled(
        heights_df.select(*keys, "point", "x", density.alias("density"))
    )
