"""Numeric expressions that propagate missing values instead of raising errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from rentframe.functions.names import columns_of_type, quoted


def nan_as_null(df: DataFrame) -> dict[str, Column]:
    """Return a `withColumns` mapping that replaces NaN with null in every floating-point column of `df`."""
    return {
        name: F.expr(f"nanvl({quoted(name)}, NULL)")
        for name in columns_of_type(df, DoubleType, FloatType)
    }


def number(name: str) -> Column:
    """Cast the named column to double, replacing NaN with null."""
    return F.expr(f"nanvl(CAST({quoted(name)} AS DOUBLE), NULL)")


def is_positive(name: str) -> Column:
    """Check that the named column is positive. Excludes NaN, which Spark orders above every number."""
    return F.expr(f"{quoted(name)} > 0 AND NOT isnan({quoted(name)})")


def indicator(name: str) -> Column:
    """Encode a boolean column as 1.0 for true and 0.0 for false or null."""
    return F.expr(f"IF({quoted(name)}, 1D, 0D)")


def clip(
    value: Column, lower: Column | float | None, upper: Column | float | None
) -> Column:
    """Clip a value to the given bounds. Null values stay null, and null bounds are ignored."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is zero."""
    return F.try_divide(numerator * 100.0, denominator)


def percent_change(value: Column, base: Column) -> Column:
    """Return the percentage change from `base` to `value`, or null if `base` is zero."""
    return percent(value - base, base)


def has_multiple_values(value: Column) -> Column:
    """Aggregate: check for at least two distinct values.

    Variance is unreliable here: rounding error from merging partitions leaves it slightly positive for a constant.
    """
    return F.min(value) < F.max(value)


def mean(value: Column) -> Column:
    """Aggregate: return the mean, with no rounding error when all values are equal."""
    return F.when(has_multiple_values(value), F.avg(value)).otherwise(F.min(value))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate: return the weighted mean of the non-null values."""
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def sample_std(value: Column) -> Column:
    """Aggregate: return the sample standard deviation; null for one value and exactly 0 for several equal values."""
    return F.when(has_multiple_values(value), F.stddev_samp(value)).when(
        F.count(value) > 1, 0.0
    )


def total(count: Column, where: Column | None = None) -> Column:
    """Aggregate: sum `count` over the rows matching `where`, returning 0 if there are none."""
    return F.coalesce(F.sum(count if where is None else F.when(where, count)), F.lit(0))
