"""Column profiling. The number of table scans is independent of the number of columns."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from rentframe.functions.names import (
    existing_columns,
    column_name_at,
    columns_of_type,
    quoted,
)
from rentframe.functions.numbers import percent, total
from rentframe.operators.quantiles import QUARTILES, GroupedValues
from rentframe.operators.selection import nan_to_null
from rentframe.operators.tally import Tally
from rentframe.operators.value_counts import value_counts
from rentframe.sources.tables import create_small_table
from rentframe.sources.workspace import checkpoint

# Lowercase values that identify a string column as a yes/no flag, and the values counted as true and false.
# Unlike in cleaning, digits are excluded because a column of ones and zeros could be a count.
FLAG_MARKERS = ("si", "sí", "no")
YES_ANSWERS = ("si", "sí", "yes")
NO_ANSWERS = ("no",)

# Low-variance threshold for a flag's minority share, and mostly-null threshold for a column's non-null share.
LOW_VARIANCE_PCT = 10
MOSTLY_NULL_PCT = 1

_NUMERIC_MEASURES = ("mean", "std", "min_value", *QUARTILES, "max_value")


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row of (n_rows, n_columns)."""
    return df.agg(
        F.count("*").alias("n_rows"), F.lit(len(df.columns)).alias("n_columns")
    )


def column_info(df: DataFrame) -> DataFrame:
    """Return each column's 1-based position, data type and count of values that are neither null nor NaN."""
    data_type = column_name_at(
        [data_type for _, data_type in df.dtypes], "index"
    ).alias("data_type")
    counts = _non_null_counts(df, df.columns)
    return counts.select(
        "column_name", F.expr("index + 1 AS position"), data_type, "n_non_null"
    )


def null_profile(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the count and percentage of missing values in each column."""
    null_count = F.expr("n_rows - n_non_null")
    return _non_null_counts(df, existing_columns(df, names, "null_profile")).select(
        "column_name",
        null_count.alias("n_null"),
        percent(null_count, F.col("n_rows")).alias("null_pct"),
    )


def flag_profile(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute `Profile.flags` for a DataFrame. Values too long to be yes/no are nulled to avoid shuffling them."""
    max_bytes = max(
        len(word.upper().encode())
        for word in (*FLAG_MARKERS, *YES_ANSWERS, *NO_ANSWERS)
    )
    names = existing_columns(df, names, "flag_profile")
    projections = [
        f"IF(octet_length(string({name})) <= {max_bytes}, {name}, NULL) {name}"
        for name in map(quoted, names)
    ]
    return Profile.of(df.selectExpr(*projections)).flags()


def describe(df: DataFrame, counts: Tally | None = None) -> DataFrame:
    """Compute `Profile.describe` for a materialised table.

    Passing precomputed `counts` avoids scanning the table. Otherwise, numeric columns are bucketed rather than
    counted per distinct value.
    """
    numeric_columns = columns_of_type(df, NumericType)
    categorical_columns = [name for name in df.columns if name not in numeric_columns]
    category_counts = (
        counts.value_counts(categorical_columns)
        if counts
        else value_counts(df, categorical_columns)
    )
    numeric_values = (
        counts.numbers(numeric_columns)
        if counts
        else GroupedValues.of_columns(df, numeric_columns)
    )
    return Profile(category_counts, df.schema.fields).describe(numeric_values)


class Profile:
    """A table's materialised value counts, from which all summaries are derived without rescanning the table."""

    def __init__(self, counts: DataFrame, fields: Sequence[StructField]):
        self._counts = counts
        self._fields = list(fields)

    @classmethod
    def of(
        cls,
        df: DataFrame,
        names: Sequence[str] | None = None,
        copies: Column | None = None,
    ) -> Self:
        """Profile the named columns (all by default), skipping any that don't exist.

        If `df` was deduplicated, `copies` gives the number of raw rows each row represents.
        """
        names = df.columns if names is None else existing_columns(df, names, "profile")
        counts = value_counts(
            df, names, sums={"n_raw": F.lit(1) if copies is None else copies}
        )
        return cls(checkpoint(counts), [df.schema[name] for name in names])

    def only(self, names: Sequence[str]) -> Self:
        """Return the profile restricted to the given columns."""
        fields = [field for field in self._fields if field.name in names]
        return type(self)(
            self._counts.where(F.col("column_name").isin(list(names))), fields
        )

    def frequencies(self) -> DataFrame:
        """Return (column_name, value, n, pct) for every distinct value, including null."""
        row_counts = F.broadcast(
            self._per_column(n_rows=total(F.col("n"))).select("column_name", "n_rows")
        )
        pct = percent(F.col("n"), F.col("n_rows")).alias("pct")
        return self._counts.join(row_counts, "column_name").select(
            "column_name", "value", "n", pct
        )

    def summary(self) -> DataFrame:
        """Return each column's raw and deduplicated row counts, null and distinct counts, and top value percentage."""
        return self._per_column(
            n_raw=total(F.col("n_raw")),
            n_rows=total(F.col("n")),
            n_null=total(F.col("n"), F.isnull("value")),
            n_unique=F.count("value"),
            top_pct=percent(
                F.expr("max(n) FILTER (WHERE value IS NOT NULL)"), F.sum("n")
            ),
        ).drop("data_type", "is_numeric")

    def raw_column_info(self) -> DataFrame:
        """Return `column_info` for the rows before deduplication."""
        return self._per_column(
            n_non_null=total(F.col("n_raw"), F.isnotnull("value"))
        ).drop("is_numeric")

    def duplicate_count(self) -> DataFrame:
        """Return a single row with the row counts before and after deduplication, and the number of duplicates."""
        return self.summary().selectExpr(
            "max(n_raw) AS n_rows",
            "max(n_rows) AS n_distinct",
            "max(n_raw - n_rows) AS n_duplicates",
        )

    def describe(self, numeric_values: GroupedValues | None = None) -> DataFrame:
        """Return summary statistics for each column, with null where not applicable.

        Numeric columns get the mean, standard deviation, min, max and exact quartiles. Other columns, including
        booleans, get the distinct count and the mode, with ties broken by smallest value. Pass `numeric_values`
        if the profile has no value counts for the numeric columns.
        """
        is_categorical = "value IS NOT NULL AND number IS NULL"
        count_stats = self._per_column(
            n=total(F.col("n"), F.isnotnull("value")),
            n_unique=F.count("value"),
            top_value=F.expr(
                f"min_by(value, struct(-n, value)) FILTER (WHERE {is_categorical})"
            ),
            top_count=F.expr(f"max(n) FILTER (WHERE {is_categorical})"),
        ).withColumn("n_unique", F.expr("IF(is_numeric, NULL, n_unique)"))
        if numeric_values is None:
            weighted = self._counts.selectExpr(
                "column_name", "number value", "n weight"
            )
            numeric_values = GroupedValues(weighted, ["column_name"])
        moments = numeric_values.labelled(numeric_values.moments()).withColumnRenamed(
            "n", "n_numbers"
        )
        numeric_stats = moments.join(
            numeric_values.quantiles(QUARTILES).drop("n"), "column_name"
        )
        count = F.coalesce("n_numbers", "n").alias("n")
        return count_stats.join(numeric_stats, "column_name", "left").select(
            "column_name",
            count,
            *_NUMERIC_MEASURES,
            "n_unique",
            "top_value",
            "top_count",
        )

    def flags(self) -> DataFrame:
        """Report whether each column looks like a yes/no flag and, if so, its true/false distribution."""
        return self._categories().select(
            "column_name",
            "is_boolean_like",
            "n_true",
            "n_false",
            "true_pct",
            "false_pct",
            "is_low_variance",
        )

    def categorical(self) -> DataFrame:
        """Report each column's cardinality and null rate, and whether it is boolean-like and low-variance."""
        flag_metrics = ["is_boolean_like", "true_pct", "false_pct", "is_low_variance"]
        return self._categories().select(
            "column_name", "n_distinct", "n_null", "null_pct", *flag_metrics
        )

    def drop_candidates(self, flag_candidates: Sequence[str]) -> DataFrame:
        """Return one row per column with the first matching `reason` to drop it as uninformative, or null.

        The reasons are null_or_zero, constant, mostly_null and, for `flag_candidates` only, low_variance.
        """
        informative_count = F.expr(
            "count_if(IF(number IS NULL, value NOT IN ('0', '0.0'), number != 0))"
        )
        reason = (
            F.when(F.expr("n_informative = 0"), "null_or_zero")
            .when(F.expr("n_distinct = 1"), "constant")
            .when(
                F.expr(f"100 * (n_rows - n_null) < {MOSTLY_NULL_PCT} * n_rows"),
                "mostly_null",
            )
            .when(
                F.col("is_low_variance")
                & F.col("column_name").isin(list(flag_candidates)),
                "low_variance",
            )
        )
        return (
            self._categories(n_informative=informative_count)
            .withColumn("reason", reason)
            .selectExpr(
                "column_name",
                "n_rows - n_null AS n_non_null",
                "n_distinct AS n_unique",
                "reason",
            )
        )

    def _categories(self, **extra_aggregates: Column) -> DataFrame:
        count = F.col("n")
        lowercase_value = F.lower("value")
        is_flag = F.count_if(lowercase_value.isin(*FLAG_MARKERS)) > 0
        column_stats = self._per_column(
            n_rows=total(count),
            n_distinct=F.count("value"),
            n_null=total(count, F.isnull("value")),
            is_boolean_like=is_flag,
            n_true=F.when(is_flag, total(count, lowercase_value.isin(*YES_ANSWERS))),
            n_false=F.when(is_flag, total(count, lowercase_value.isin(*NO_ANSWERS))),
            **extra_aggregates,
        )
        boolean_count = F.expr("n_true + n_false")
        return column_stats.withColumns(
            {
                "null_pct": percent(F.col("n_null"), F.col("n_rows")),
                "true_pct": percent(F.col("n_true"), boolean_count),
                "false_pct": percent(F.col("n_false"), boolean_count),
                "is_low_variance": F.least("n_true", "n_false") * 100
                < boolean_count * LOW_VARIANCE_PCT,
            }
        )

    def _per_column(self, **aggregates: Column) -> DataFrame:
        """Aggregate the value counts by column. Every column gets a row, even if the table is empty."""
        metadata_df = create_small_table(
            self._counts.sparkSession,
            [
                (
                    field.name,
                    position,
                    field.dataType.simpleString(),
                    isinstance(field.dataType, NumericType),
                )
                for position, field in enumerate(self._fields, start=1)
            ],
            "column_name string, position int, data_type string, is_numeric boolean",
        )
        metadata_aggregates = {name: F.max(name) for name in metadata_df.columns[1:]}
        return (
            self._counts.unionByName(metadata_df, allowMissingColumns=True)
            .groupBy("column_name")
            .agg(
                *[
                    expr.alias(name)
                    for name, expr in (metadata_aggregates | aggregates).items()
                ]
            )
        )


def _non_null_counts(df: DataFrame, names: Sequence[str]) -> DataFrame:
    counts = ", ".join(f"count({quoted(name)})" for name in names)
    return (
        nan_to_null(df)
        .selectExpr(
            "count(*) AS n_rows", f"CAST(array({counts}) AS ARRAY<BIGINT>) AS counts"
        )
        .select("n_rows", F.posexplode("counts").alias("index", "n_non_null"))
        .withColumn("column_name", column_name_at(names, "index"))
    )
