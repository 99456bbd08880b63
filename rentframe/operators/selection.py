"""Column selection and row filtering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from rentframe.functions.names import (
    column,
    columns,
    existing_columns,
    columns_of_type,
    quoted,
    require_columns,
)
from rentframe.functions.numbers import nan_as_null
from rentframe.functions.text import parse_flag


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, so missing values have a single representation."""
    return df.withColumns(nan_as_null(df))


def select_existing(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the given columns in the requested order, skipping missing ones with a warning."""
    return df.select(columns(existing_columns(df, names, "select")))


def select_numeric(df: DataFrame) -> DataFrame:
    """Select the columns with a numeric type. Booleans and numeric strings are excluded."""
    return df.select(columns(columns_of_type(df, NumericType)))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the given columns, skipping missing ones with a warning."""
    return df.drop(*existing_columns(df, names, "drop"))


def drop_null_rows(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop rows with null or NaN in any of the given columns. The filter is pushed down to the scan."""
    require_columns(df, names)
    float_cols = nan_as_null(df)
    not_null_predicates = [f"{quoted(name)} IS NOT NULL" for name in names]
    not_nan_predicates = [
        f"NOT isnan({quoted(name)})" for name in names if name in float_cols
    ]
    return df.where(" AND ".join(not_null_predicates + not_nan_predicates) or "TRUE")


def filter_flag(df: DataFrame, name: str) -> DataFrame:
    """Keep rows where the flag column is true. Non-boolean columns are parsed as yes/no strings."""
    require_columns(df, [name])
    if dict(df.dtypes)[name] == "boolean":
        return df.where(column(name))
    return df.where(parse_flag(column(name).cast("string")))


def head_rows(df: DataFrame, keys: Sequence[str], size: int = 5) -> DataFrame:
    """Return the first `size` rows ordered by `keys`, using a per-partition top-k rather than a global sort."""
    return df.orderBy(columns(keys)).limit(size)
