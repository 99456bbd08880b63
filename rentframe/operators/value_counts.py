"""Single-scan value counts for multiple columns of any type, used by profiles and category charts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, IntegralType

from rentframe.functions.names import column_name_at, columns_of_type, quoted

# Composite key that identifies a (column, value) pair in the output of `unpivot_cells`.
CELL_KEYS = ("_index", "_text", "_whole", "_real")


def value_counts(
    df: DataFrame, names: Sequence[str], sums: Mapping[str, Column] | None = None
) -> DataFrame:
    """Count the occurrences of each value in each column, including nulls, as (column_name, value, number, n).

    `value` is the value as a string, and `number` is the value as a double for numeric columns. NaN is treated as
    null. `sums` maps output column names to additional expressions to sum alongside the count.
    """
    sums = sums or {}
    aggregates = [F.count("*").alias("n"), *[F.sum(name).alias(name) for name in sums]]
    return decode_cells(
        unpivot_cells(df, names, sums).groupBy(*CELL_KEYS).agg(*aggregates), names
    )


def unpivot_cells(
    df: DataFrame, names: Sequence[str], passthrough: Mapping[str, Column]
) -> DataFrame:
    """Unpivot to one row per input row and column, containing `CELL_KEYS` and the `passthrough` columns.

    Numeric values stay numeric. Aggregate by the keys before calling `decode_cells`, so that only distinct
    values are formatted as strings.
    """
    int_names = columns_of_type(df, IntegralType)
    float_names = columns_of_type(df, DoubleType, FloatType)
    numeric_arrays = {
        "_wholes": _masked_array(names, int_names, "bigint({})"),
        "_reals": _masked_array(
            names, [*float_names, *columns_of_type(df, DecimalType)], "double({})"
        ),
    }
    string_array = _masked_array(
        names,
        [name for name in names if name not in int_names + float_names],
        "string({})",
    )
    extra_cols = [
        value.alias(name) for name, value in {**numeric_arrays, **passthrough}.items()
    ]
    # With an inner explode, Catalyst would build the array a second time just to check that it is not empty.
    return (
        df.select(*extra_cols, string_array.alias("_texts"))
        .select("*", F.posexplode_outer("_texts").alias("_index", "_text"))
        .where("_index IS NOT NULL")
        .selectExpr(
            "_index",
            "_text",
            "get(_wholes, _index) _whole",
            "nanvl(get(_reals, _index), NULL) _real",
            *passthrough,
        )
    )


def decode_cells(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace `CELL_KEYS` with the columns column_name, value and number."""
    return df.select(
        column_name_at(names, "_index").alias("column_name"),
        F.expr("coalesce(_text, string(_whole), string(_real)) AS value"),
        F.expr("coalesce(_real, double(_whole)) AS number"),
        *[name for name in df.columns if name not in CELL_KEYS],
    )


def _masked_array(
    names: Sequence[str], included_names: Sequence[str], cast_template: str
) -> Column:
    """Build an array with one element per column in `names`, using null for columns not in `included_names`."""
    elements = [
        cast_template.format(quoted(name) if name in included_names else "NULL")
        for name in names
    ]
    return F.expr(
        f"array({', '.join(elements)})"
        if names
        else f"array_repeat({cast_template.format('NULL')}, 0)"
    )
