"""Expressions that control Spark's query plan without changing results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pushdown_barrier(value: Column) -> Column:
    """Wrap an expression in a single-row generator to block predicate pushdown. Use with `withColumn`.

    Catalyst inlines a column's expression into every downstream filter on it and pushes those towards the scan, so an
    expensive expression can be evaluated dozens of times per row. It does not push them through the generator.
    """
    return F.explode(F.array(value))


def without_whole_stage_codegen(value: Column) -> Column:
    """Disable whole-stage codegen for a projection by adding a no-op higher-order function; see `wide_array`."""
    return F.when(F.expr("forall(array_repeat(true, 0), value -> value)"), value)


def with_wide_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column built from one expression per field of a wide row, behind a `pushdown_barrier`.

    The value gets its own projection because, inside the generator, it would be interpreted or become part of a method
    too large for the JVM to compile.
    """
    return df.withColumn(name, without_whole_stage_codegen(value)).withColumn(
        name, pushdown_barrier(F.col(name))
    )


def wide_array(values: Sequence[Column]) -> Column:
    """Build a large array of doubles without whole-stage codegen.

    Whole-stage codegen would put every element's code in one method, which may be too large for the JVM to
    compile. It skips any projection with a higher-order function, even this no-op over an empty array; Spark then
    splits the generated code into small methods.
    """
    return F.concat(
        F.array(*values), F.expr("transform(array_repeat(0D, 0), value -> value)")
    )
