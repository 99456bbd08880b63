"""Column name quoting and exact-match lookup.

Spark resolves names case-insensitively and treats a dot as field access. Caller-supplied names go through
these helpers so that they refer to the column with that exact name.
"""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

logger = logging.getLogger(__name__)


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by name, escaping any special characters."""
    return F.expr(quoted(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Return a column reference for each name."""
    return [column(name) for name in names]


def existing_columns(df: DataFrame, names: Iterable[str], step: str) -> list[str]:
    """Return the requested names found in `df`, deduplicated and in request order. Warn about missing ones."""
    requested = dict.fromkeys(names)
    available = set(df.columns)
    if missing := [name for name in requested if name not in available]:
        logger.warning("%s: skipping absent columns: %s", step, ", ".join(missing))
    return [name for name in requested if name in available]


def has_columns(df: DataFrame, names: Sequence[str], step: str) -> bool:
    """Check that `df` has every column a step requires. Warn about missing ones."""
    return set(existing_columns(df, names, step)) == set(names)


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ValueError if `df` is missing any of the given columns."""
    available = set(df.columns)
    if missing := [name for name in names if name not in available]:
        raise ValueError(f"Missing columns: {', '.join(missing)}")


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of columns with the given types, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def column_name_at(names: Iterable[str], index_col: str) -> Column:
    """Look up the name at the zero-based index stored in `index_col`.

    Operators group by column index, which hashes faster than the name, and map it back to the name afterwards.
    """
    return F.get(F.lit(list(names)).cast("array<string>"), column(index_col))
