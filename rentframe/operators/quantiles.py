"""Exact quantiles for groups of any size, computed in two scans without shuffling the input rows.

Spark's `percentile` and `median` buffer all values of a group in a single task's memory. Here, the first scan
only builds a fine-grained histogram to find the bucket that contains each target rank. The second scan filters
to the values in those buckets, typically under 1% of the data, and sorts only those.
If a target bucket is oversized, as happens with coordinates, an intermediate scan splits it into sub-buckets.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentframe.functions.names import (
    column,
    columns,
    existing_columns,
    column_name_at,
    quoted,
)
from rentframe.functions.numbers import number
from rentframe.functions.planning import pushdown_barrier
from rentframe.operators.joins import Lookup
from rentframe.operators.ordering import group_rows_per_task, with_running_total

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Values are bucketed by rounding to this many significant bits, giving a relative bucket width under 0.2%.
# Regardless of row count, a group spans a few thousand buckets in practice and two million at most.
_BUCKET_BITS = 10

# An oversized bucket is split into 2 ** 16 sub-buckets.
_PART_BITS = _BUCKET_BITS + 16

_WORKING_COLUMNS = {
    "value",
    "weight",
    "bucket",
    "_part",
    "size",
    "lowest",
    "before",
    "through",
    "total",
    "n",
}


class GroupedValues:
    """Grouped numeric values, held as `rows` of (*keys, value, weight).

    Pass a materialized DataFrame, as it is scanned several times. Null and NaN values are excluded. A null key
    forms its own group. A key listed in `labels` holds indices into its label list, which hash faster than
    strings; the indices are decoded to labels in the results.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        labels: Mapping[str, Sequence[str]] | None = None,
    ):
        if conflicts := _WORKING_COLUMNS.intersection(key.lower() for key in keys):
            raise ValueError(
                f"Rename these keys, whose names are needed for working columns: {sorted(conflicts)}"
            )
        weight = "weight" if "weight" in rows.columns else "1L AS weight"
        valid_df = rows.where("value IS NOT NULL AND NOT isnan(value)")
        self.rows = valid_df.selectExpr(
            *map(quoted, keys), "double(value) AS value", weight
        )
        self.keys = list(keys)
        self.labels = dict(labels or {})

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], value: Column) -> Self:
        """Create an instance from one value per row, grouped by one or more keys."""
        return cls(
            df.select(*columns(keys), pushdown_barrier(value).alias("value")), keys
        )

    @classmethod
    def of_columns(
        cls,
        df: DataFrame,
        names: Sequence[str],
        by: Sequence[str] = (),
        weight: str | None = None,
    ) -> Self:
        """Unpivot the named columns, skipping missing ones, and group by `by` and `column_name`.

        Rows are weighted by the `weight` column, or by 1 if it is not given.
        """
        names = existing_columns(df, names, "statistics")
        values = F.array(*[number(name) for name in names]).cast("array<double>")
        weight_cols = [column(weight).alias("weight")] if weight else []
        unpivoted_df = df.select(
            *columns(by),
            *weight_cols,
            F.posexplode(values).alias("column_name", "value"),
        )
        return cls(unpivoted_df, [*by, "column_name"], {"column_name": names})

    def beside(self, other: "GroupedValues") -> "GroupedValues":
        """Return the union with `other`, which must have the same labelled keys and no groups in common."""
        offset_df = other.rows.withColumns(
            {key: column(key) + len(names) for key, names in self.labels.items()}
        )
        labels = {
            key: [*names, *other.labels[key]] for key, names in self.labels.items()
        }
        return GroupedValues(self.rows.unionByName(offset_df), self.keys, labels)

    def quantiles(self, levels: Mapping[str, float], at_least: int = 1) -> DataFrame:
        """Return one row per group with its keys, its count `n` and a column for each named quantile level.

        Groups with fewer than `at_least` values are omitted. Quantiles are linearly interpolated at position
        level * (n - 1) of the sorted values.
        """
        return self.labelled(self.unlabelled_quantiles(levels, at_least))

    def medians(self, name: str = "median", at_least: int = 1) -> DataFrame:
        """Return the keys, count `n` and median (as column `name`) of each group with `at_least` or more values."""
        return self.quantiles({name: 0.5}, at_least)

    def moments(self) -> DataFrame:
        """Return n, mean, sample standard deviation, min_value and max_value per group, without decoding labels."""
        keys = columns(self.keys)
        # Spark has no weighted variance, so aggregate rows of equal weight first and then pool the results.
        partial_stats_df = self.rows.groupBy(*keys, "weight").agg(
            F.expr("sum(weight) AS n"),
            F.expr("avg(value) AS mean"),
            F.expr("var_pop(value) AS variance"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
        )
        window = Window.partitionBy(keys)
        sum_of_squares_sql = "IF(min(low) = max(high), 0, sum(n * (variance + (mean - pooled) * (mean - pooled))))"
        return (
            partial_stats_df.withColumn(
                "pooled",
                F.sum(F.expr("n * mean")).over(window) / F.sum("n").over(window),
            )
            .groupBy(keys)
            .agg(
                F.expr("sum(n) AS n"),
                F.expr("IF(min(low) = max(high), min(low), max(pooled)) AS mean"),
                F.expr(f"sqrt(try_divide({sum_of_squares_sql}, sum(n) - 1)) AS std"),
                F.expr("min(low) AS min_value"),
                F.expr("max(high) AS max_value"),
            )
        )

    def unlabelled_quantiles(
        self, levels: Mapping[str, float], at_least: int = 1
    ) -> DataFrame:
        """Compute `quantiles` without decoding key indices to labels."""
        if not all(0 <= level <= 1 for level in levels.values()):
            raise ValueError(
                f"Quantile levels must lie between 0 and 1: {dict(levels)}"
            )
        quantile_cols = [
            _interpolate_quantile(level).alias(name) for name, level in levels.items()
        ]
        ranked_df = self._ranked_within(
            self._wanted_buckets(levels.values(), at_least), list(levels.values())
        )
        return ranked_df.groupBy(columns(self.keys)).agg(
            F.expr("max(total) AS n"), *quantile_cols
        )

    def per_group(self, df: DataFrame) -> Lookup:
        """Wrap an unlabelled DataFrame with one row per group in a null-safe lookup for joining to `rows`."""
        return Lookup(df, self.keys, match_nulls=True)

    def labelled(self, df: DataFrame) -> DataFrame:
        """Replace the indices in key columns with their labels."""
        return df.withColumns(
            {key: column_name_at(labels, key) for key, labels in self.labels.items()}
        )

    def _wanted_buckets(self, levels: Iterable[float], at_least: int) -> Lookup:
        """Find the buckets that contain a target rank (first scan).

        `before` is the cumulative weight of the group's preceding buckets.
        """
        keys = columns(self.keys)
        histogram_df = _aggregate_bucket_stats(
            self.rows, [*keys, _round_to_bits(_BUCKET_BITS).alias("bucket")]
        )
        window = Window.partitionBy(keys).orderBy("bucket")
        cumulative_weight, total_weight = (
            F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, frame_end))
            for frame_end in (Window.currentRow, Window.unboundedFollowing)
        )
        cumulative_df = histogram_df.withColumns(
            {"before": cumulative_weight - F.col("size"), "total": total_weight}
        )
        target_df = cumulative_df.where(
            f"total >= {at_least} AND ({_contains_rank_sql(levels)})"
        )
        return Lookup(target_df, [*self.keys, "bucket"], match_nulls=True)

    def _wanted_parts(
        self, buckets: Lookup, nonuniform: Lookup, levels: Iterable[float]
    ) -> Lookup:
        """Replace the `nonuniform` buckets with their sub-buckets that contain a target rank (intermediate scan)."""
        keys = columns(buckets.keys)
        stats_df = _aggregate_bucket_stats(
            nonuniform.join(self._in_buckets(), "inner"),
            [*keys, "before", "total", "_part"],
        )
        offset = F.sum("size").over(Window.partitionBy(keys).orderBy("_part")) - F.col(
            "size"
        )
        sub_buckets_df = stats_df.withColumn("before", F.col("before") + offset).where(
            _contains_rank_sql(levels)
        )
        uniform_df = buckets.table.where("rows_to_sort = 0").withColumn(
            "_part", F.col("lowest")
        )
        return Lookup(
            sub_buckets_df.unionByName(uniform_df),
            [*buckets.keys, "_part"],
            match_nulls=True,
        )

    def _ranked_within(self, buckets: Lookup, levels: Sequence[float]) -> DataFrame:
        """Return the distinct values in `buckets` with their cumulative group weight as `through` (second scan).

        A bucket with one distinct value is already resolved, so discrete data such as counts often skips this scan.
        """
        nonuniform = buckets.where("rows_to_sort > 0")
        rows_per_task = group_rows_per_task(self.rows.sparkSession)
        bucket_cols = [*columns(buckets.keys), "before", "total"]
        uniform_df = buckets.table.where("rows_to_sort = 0").select(
            *bucket_cols, F.expr("lowest AS value"), F.expr("size AS weight")
        )
        (max_bucket_rows,) = nonuniform.measure(F.max("rows_to_sort"))
        if not max_bucket_rows:
            return uniform_df.withColumn("through", F.expr("before + weight"))
        if max_bucket_rows > rows_per_task and "_part" not in buckets.keys:
            return self._ranked_within(
                self._wanted_parts(buckets, nonuniform, levels), levels
            )
        distinct_df = (
            nonuniform.join(self._in_buckets(), "inner")
            .groupBy(*bucket_cols, "value")
            .agg(F.expr("sum(weight) AS weight"))
            .unionByName(uniform_df)
        )
        # A group has at most two buckets per level. If they fit in one task, all later steps can share one shuffle.
        is_small = 2 * len(levels) * max_bucket_rows <= rows_per_task
        distinct_df = (
            distinct_df.repartition(*columns(self.keys)) if is_small else distinct_df
        )
        ranked_df = with_running_total(
            distinct_df,
            buckets.keys,
            [F.col("value")],
            F.col("weight"),
            known_small=is_small,
        )
        return ranked_df.withColumn("through", F.expr("before + running_total"))

    def _in_buckets(self) -> DataFrame:
        return self.rows.withColumns(
            {
                "bucket": _round_to_bits(_BUCKET_BITS),
                "_part": _round_to_bits(_PART_BITS),
            }
        )


def _round_to_bits(bits: int) -> Column:
    """Round `value` to `bits` significant bits by Veltkamp splitting, which is monotonic and takes three operations."""
    clamped_sql = "least(greatest(value, -1e290D), 1e290D)"
    scaled_sql = f"({clamped_sql} * {2 ** (53 - bits) + 1}D)"
    return F.expr(f"{scaled_sql} - ({scaled_sql} - {clamped_sql})")


def _aggregate_bucket_stats(rows: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.expr("sum(weight) AS size"),
        F.expr("min(value) AS lowest"),
        F.expr("IF(min(value) = max(value), 0, count(*)) AS rows_to_sort"),
    )


def _contains_rank_sql(levels: Iterable[float]) -> str:
    ranks = [_rank_sql(level, "total") for level in levels]
    return " OR ".join(
        f"(before <= ceil({rank}) AND before + size > floor({rank}))" for rank in ranks
    )


def _rank_sql(level: float, count_sql: str) -> str:
    return f"({float(level)!r}D * ({count_sql} - 1))"


def _interpolate_quantile(level: float) -> Column:
    """Build an aggregate that interpolates between adjacent ranked values, returning the exact value if they match."""
    lower, upper = (
        f"min(IF(through > {fn}({_rank_sql(level, 'total')}), value, NULL))"
        for fn in ("floor", "ceil")
    )
    fraction = f"({_rank_sql(level, 'max(total)')} % 1)"
    return F.expr(
        f"IF({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction})"
    )
