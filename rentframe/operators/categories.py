"""Category counts, top-N selection and display order for bar charts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from rentframe.functions.names import column, existing_columns, columns_of_type
from rentframe.functions.text import parse_plain_number
from rentframe.operators.ordering import with_position
from rentframe.operators.value_counts import value_counts
from rentframe.sources.workspace import checkpoint

TOP_CATEGORIES = 15
OTHER = "Other"


def top_categories(
    df: DataFrame,
    cols: Sequence[str],
    top: int = TOP_CATEGORIES,
    weight: str | None = None,
) -> DataFrame:
    """Return (column_name, position, value_number, value_text, n, is_other): one row per bar for each column.

    A column with more than `top` distinct non-null values gets the most frequent ones, then an "Other" bar for the
    rest. Otherwise every value is included: numbers and booleans ascending, strings by descending count. Ties are
    broken by ascending value. Counts are weighted by the `weight` column, if given.
    """
    counts = _non_null_counts(df, cols, "top_categories", weight)
    column_stats = counts.groupBy("column_name").agg(
        F.sum("n").alias("n_all"), (F.count("*") > top).alias("is_cut")
    )
    window = Window.partitionBy("column_name")
    # Filtering on the rank lets Spark keep only `top` rows per column in each task before the shuffle.
    rank = F.row_number().over(window.orderBy(F.desc("n"), "number", "value"))
    top_counts = counts.withColumn("rank", rank).where(F.col("rank") <= top)
    sort_by_count = F.col("is_cut") | ~has_natural_order(df)
    bars = top_counts.join(F.broadcast(column_stats), "column_name").withColumns(
        {
            "position": F.row_number().over(
                window.orderBy(F.when(sort_by_count, -F.col("n")), "number", "value")
            ),
            "n_other": F.col("n_all") - F.sum("n").over(window),
        }
    )
    bar = F.struct("position", *typed_value(), "n", F.lit(False).alias("is_other"))
    other_bar = F.struct(
        F.lit(top + 1), F.lit(None), F.lit(OTHER), "n_other", F.lit(True)
    )
    bar_type = bars.select(bar).schema[0].dataType
    needs_other_bar = F.col("is_cut") & (F.col("position") == top)
    output_bars = F.when(
        needs_other_bar, F.array(bar, other_bar.cast(bar_type.simpleString()))
    ).otherwise(F.array(bar))
    return bars.select("column_name", F.inline(output_bars))


def category_order(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return (column_name, value, n, position) for every distinct non-null value, as a string.

    If all of a column's values parse as numbers they are sorted numerically, so that 2 precedes 10; otherwise by
    descending count. Ties are broken lexicographically, and false precedes true.
    """
    # Both boolean values map to zero, so they fall back to lexicographic order.
    numeric_value = F.coalesce(
        "number", parse_plain_number(F.col("value")), F.when(has_natural_order(df), 0.0)
    )
    counts = _non_null_counts(df, cols, "category_order").withColumn(
        "number", numeric_value
    )
    column_stats = counts.groupBy("column_name").agg(
        F.bool_and(F.isnotnull("number")).alias("is_numeric")
    )
    rank_key = F.expr("IF(is_numeric, number, -n) AS rank_key")
    keyed = counts.join(F.broadcast(column_stats), "column_name").select(
        "column_name", "value", "n", rank_key
    )
    return with_position(
        keyed, ["column_name"], [F.col("rank_key"), F.col("value")]
    ).drop("rank_key")


def has_natural_order(df: DataFrame) -> Column:
    """Return whether `column_name` refers to a numeric or boolean column of `df`."""
    return F.col("column_name").isin(columns_of_type(df, NumericType, BooleanType))


def typed_value() -> list[Column]:
    """Return `value_number` and `value_text` expressions for a value-counts row; whichever doesn't apply is null."""
    return [
        F.expr("number AS value_number"),
        F.expr("IF(number IS NULL, value, NULL) AS value_text"),
    ]


def _non_null_counts(
    df: DataFrame, cols: Sequence[str], step_name: str, weight: str | None = None
) -> DataFrame:
    counts = value_counts(
        df,
        existing_columns(df, cols, step_name),
        {"weight": column(weight)} if weight else None,
    )
    if weight:
        counts = counts.drop("n").withColumnRenamed("weight", "n")
    return checkpoint(counts).where("value IS NOT NULL")
