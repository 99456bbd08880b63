"""Materialized value counts, for jobs that compute many single-column statistics."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
)

from rentframe.functions.names import existing_columns, columns_of_type, quoted
from rentframe.operators.quantiles import GroupedValues
from rentframe.operators.value_counts import CELL_KEYS, unpivot_cells, decode_cells
from rentframe.sources.workspace import checkpoint, staged

WEIGHT = "_weight"


class Tally:
    """Value counts for the named columns, computed in one scan and materialized.

    Counting shuffles the distinct values, so it is only worthwhile when several statistics reuse the result.
    Quantiles of the numeric columns at `levels` are precomputed together and cached. `by` adds grouping keys, on
    which `rows` can be filtered. Set `read_whole` if every consumer needs most of the columns.
    """

    def __init__(
        self,
        df: DataFrame,
        names: Sequence[str],
        levels: Iterable[float] = (),
        by: Mapping[str, Column] | None = None,
        read_whole: bool = False,
    ):
        self._df = df
        self._names = existing_columns(df, names, "tally")
        self._by = by or {}
        counts_df = (
            unpivot_cells(df, self._names, self._by)
            .groupBy(*CELL_KEYS, *self._by)
            .agg(F.count("*").alias("n"))
        )
        # Sorting by column index lets readers skip the Parquet pages of columns they do not need.
        self._counts = (
            checkpoint(counts_df)
            if read_whole
            else staged(counts_df.sortWithinPartitions("_index"))
        )
        self._numeric = columns_of_type(df, NumericType)
        self._quantiles = None
        if named_levels := {_quantile_column_name(level): level for level in levels}:
            self._quantiles = checkpoint(
                self.numbers(self._numeric).unlabelled_quantiles(named_levels)
            )

    def value_counts(self, names: Sequence[str]) -> DataFrame:
        """Return the same result as the `value_counts` function for the given columns."""
        return decode_cells(
            self._counts.where(self._is_among("_index", names)), self._names
        )

    def numbers(self, names: Sequence[str]) -> GroupedValues:
        """Return the equivalent of `GroupedValues.of_columns`, with equal values combined into one weighted row."""
        names = existing_columns(self._df, names, "statistics")
        if not set(names) <= set(self._numeric):
            return GroupedValues.of_columns(self.rows(names), names, weight=WEIGHT)
        # Parquet makes every column nullable, and a nullable join key requires a more expensive join.
        weighted_df = self._counts.where(self._is_among("_index", names)).selectExpr(
            "ifnull(_index, -1) AS column_name",
            "coalesce(_real, double(_whole)) AS value",
            "n AS weight",
        )
        values = GroupedValues(
            weighted_df, ["column_name"], {"column_name": self._names}
        )
        if self._quantiles is None:
            return values
        return _CachedQuantileValues(
            values, self._quantiles.where(self._is_among("column_name", names))
        )

    def rows(self, names: Sequence[str]) -> DataFrame:
        """Return one row per distinct value of each given column, with its count as `WEIGHT` and other columns null.

        The result can replace the source table in steps that process columns independently and ignore nulls.
        Columns that are neither numeric nor boolean are returned as strings.
        """
        exprs = [
            f"{self._value_of(name)} AS {quoted(name)}" for name in self._df.columns
        ]
        return self._counts.where(self._is_among("_index", names)).selectExpr(
            *exprs, *self._by, f"n AS {WEIGHT}"
        )

    def _is_among(self, index_column: str, names: Sequence[str]) -> str:
        indices = [
            str(index) for index, name in enumerate(self._names) if name in names
        ]
        return f"{index_column} IN ({', '.join(indices)})" if indices else "false"

    def _value_of(self, name: str) -> str:
        dtype = self._df.schema[name].dataType
        cell_key = "_text"
        if isinstance(dtype, IntegralType):
            cell_key = "_whole"
        elif isinstance(dtype, DoubleType | FloatType):
            cell_key = "_real"
        expr = f"IF({self._is_among('_index', [name])}, {cell_key}, NULL)"
        return (
            f"CAST({expr} AS {dtype.simpleString()})"
            if isinstance(dtype, NumericType | BooleanType)
            else expr
        )


class _CachedQuantileValues(GroupedValues):
    """Grouped values that use precomputed quantiles when all requested levels are cached."""

    def __init__(self, values: GroupedValues, quantiles_df: DataFrame):
        super().__init__(values.rows, values.keys, values.labels)
        self._known = quantiles_df

    def unlabelled_quantiles(
        self, levels: Mapping[str, float], at_least: int = 1
    ) -> DataFrame:
        if not set(map(_quantile_column_name, levels.values())) <= set(
            self._known.columns
        ):
            return super().unlabelled_quantiles(levels, at_least)
        quantile_cols = [
            F.col(_quantile_column_name(level)).alias(name)
            for name, level in levels.items()
        ]
        return self._known.where(F.col("n") >= at_least).select(
            *self.keys, "n", *quantile_cols
        )


def _quantile_column_name(level: float) -> str:
    return f"at_{float(level)}".replace(".", "_")
