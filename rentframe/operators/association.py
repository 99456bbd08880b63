"""Pairwise association measures between columns, computed over the rows where both are non-null.

Each column pair is one group in a single aggregation, so the query plan's width is independent of the number of
columns and each task shuffles one row per pair.
"""

from collections.abc import Iterable, Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from rentframe.functions.names import (
    columns,
    column_name_at,
    columns_of_type,
    require_columns,
)
from rentframe.functions.numbers import clip, number, total, has_multiple_values
from rentframe.operators.joins import shuffle_partitions
from rentframe.sources.tables import create_small_table


def correlation_matrix(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Return (column_x, column_y, n, corr): the Pearson correlation of every ordered pair of columns.

    `cols` defaults to all numeric columns. `corr` is null unless both columns vary over the pair's rows.
    """
    cols = list(dict.fromkeys(cols or columns_of_type(df, NumericType)))
    require_columns(df, cols)
    x, y = F.col("x"), F.col("y")
    pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    clipped = F.when(F.expr("i = j"), 1.0).otherwise(clip(pearson, -1.0, 1.0))
    values = df.select(
        F.array(*[number(name) for name in cols]).cast("array<double>").alias("values")
    )
    upper_triangle = (
        _complete_pairs(values, combinations_with_replacement(range(len(cols)), 2))
        .groupBy("i", "j")
        .agg(
            F.count(x).alias("n"),
            F.when(has_multiple_values(x) & has_multiple_values(y), clipped).alias(
                "corr"
            ),
        )
    )
    full_matrix = upper_triangle.selectExpr(
        "*", "explode(array_distinct(array(i, j))) AS first"
    )
    return full_matrix.withColumn("second", F.expr("i + j - first")).select(
        column_name_at(cols, "first").alias("column_x"),
        column_name_at(cols, "second").alias("column_y"),
        "n",
        "corr",
    )


def flag_agreement(df: DataFrame, flag_cols: Sequence[str]) -> DataFrame:
    """Return the 2x2 contingency table and `phi` coefficient of each alphabetically ordered pair of boolean columns.

    `phi` is the correlation of the two columns encoded as 0 and 1. It is null unless both vary over the pair's rows.
    """
    flag_cols = sorted(set(flag_cols))
    require_columns(df, flag_cols)
    cells = {
        "n_both": "x AND y",
        "n_only_a": "x AND NOT y",
        "n_only_b": "y AND NOT x",
        "n_neither": "NOT (x OR y)",
    }
    # Pre-aggregate rows with identical flag values, so the pairs are generated once per pattern.
    pattern_counts = df.groupBy(
        F.array(*columns(flag_cols)).cast("array<boolean>").alias("values")
    ).count()
    pattern_counts = pattern_counts.repartition(
        shuffle_partitions(df.sparkSession), "values"
    )
    margins = "double(n_both + n_only_a) * (n_only_b + n_neither) * (n_both + n_only_b) * (n_only_a + n_neither)"
    return (
        _complete_pairs(pattern_counts, combinations(range(len(flag_cols)), 2))
        .groupBy("i", "j")
        .agg(
            *[
                total(F.col("count"), F.expr(condition)).alias(name)
                for name, condition in cells.items()
            ]
        )
        .select(
            column_name_at(flag_cols, "i").alias("flag_a"),
            column_name_at(flag_cols, "j").alias("flag_b"),
            *cells,
            F.expr(
                f"try_divide(double(n_both) * n_neither - double(n_only_a) * n_only_b, sqrt({margins})) phi"
            ),
        )
    )


def _complete_pairs(df: DataFrame, pairs: Iterable[tuple[int, int]]) -> DataFrame:
    """Explode the `values` array into elements x and y for each index pair (i, j) where both are non-null.

    Every pair also gets a placeholder row of nulls, so that it appears in an aggregation even if it has no rows.
    """
    pairs = list(pairs)
    pairs_sql = ", ".join(f"struct({i}, {j})" for i, j in pairs)
    return (
        df.selectExpr(
            "*", f"inline(CAST(array({pairs_sql}) AS ARRAY<STRUCT<i: INT, j: INT>>))"
        )
        .selectExpr("*", "get(values, i) AS x", "get(values, j) AS y")
        .where("x IS NOT NULL AND y IS NOT NULL")
        .unionByName(
            create_small_table(df.sparkSession, pairs, "i int, j int"),
            allowMissingColumns=True,
        )
    )
