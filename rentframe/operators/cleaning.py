"""Data cleaning steps and their configuration.

Every step is a projection: it triggers no job, needs no shuffle and supports streaming DataFrames. Configured
columns that are missing from the input are skipped with a warning.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, TimestampNTZType, TimestampType

from rentframe.functions import text
from rentframe.functions.names import (
    has_columns,
    column,
    existing_columns,
    column_name_at,
    columns_of_type,
    quoted,
)
from rentframe.functions.planning import pushdown_barrier
from rentframe.operators.selection import drop_columns
from rentframe.operators.validity import (
    AtMost,
    RuleValidator,
    NotNegative,
    NotZero,
    Rule,
)

# The mean length of a month.
DAYS_PER_MONTH = 30.44

NULL_NEGATIVES = "null_negatives"
NULL_ZERO_SURFACE = "null_zero_surface"
NULL_ZERO_ROOMS = "null_zero_rooms"
ROOM_CONSISTENCY = "room_consistency"
SURFACE_CONSISTENCY = "surface_consistency"

_TIME_TYPES = (DateType, TimestampType, TimestampNTZType)


@dataclass(frozen=True)
class CombinedFlag:
    """A boolean column `name` defined as the logical OR of the `inputs` columns."""

    name: str
    inputs: tuple[str, ...]


@dataclass(frozen=True)
class DateFeatures:
    """Settings for replacing a date column with the months elapsed since `origin` and the month of the year."""

    column: str
    origin: date
    pattern: str | None = None
    elapsed_name: str = "meses_desde_comienzo"
    month_name: str = "mes_listing"


@dataclass(frozen=True)
class PartOfTotal:
    """A pair of columns where `part` must not exceed `total`."""

    part: str
    total: str


@dataclass(frozen=True)
class CleaningSettings:
    """The cleaning steps to run and their columns. Steps are optional and always run in the order listed here."""

    drop: tuple[str, ...] = ()
    flags: tuple[str, ...] = ()
    yes_words: tuple[str, ...] = text.YES_WORDS
    no_words: tuple[str, ...] = text.NO_WORDS
    merge: CombinedFlag | None = None
    age: str | None = None
    dates: DateFeatures | None = None
    non_negative: tuple[str, ...] = ()
    non_zero_surfaces: tuple[str, ...] = ()
    non_zero_rooms: tuple[str, ...] = ()
    rooms: PartOfTotal | None = None
    surfaces: PartOfTotal | None = None

    def validity_rules(self) -> list[Rule]:
        """Return the validation rules that set invalid values to null."""
        column_pairs = {
            ROOM_CONSISTENCY: self.rooms,
            SURFACE_CONSISTENCY: self.surfaces,
        }
        return [
            *[NotNegative(NULL_NEGATIVES, name) for name in self.non_negative],
            *[NotZero(NULL_ZERO_SURFACE, name) for name in self.non_zero_surfaces],
            *[NotZero(NULL_ZERO_ROOMS, name) for name in self.non_zero_rooms],
            *[
                AtMost(rule_name, pair.part, pair.total)
                for rule_name, pair in column_pairs.items()
                if pair
            ],
        ]


def clean(df: DataFrame, settings: CleaningSettings) -> DataFrame:
    """Run the configured cleaning steps, preserving the row count and replacing every NaN with null."""
    return build_audit(df, settings).cleaned()


def build_audit(df: DataFrame, settings: CleaningSettings) -> RuleValidator:
    """Run the parsing steps and return a `RuleValidator` for the result."""
    df = normalize_flags(
        drop_columns(df, settings.drop),
        settings.flags,
        settings.yes_words,
        settings.no_words,
    )
    if settings.merge:
        df = merge_flags(df, settings.merge)
    if settings.age:
        df = parse_age(df, settings.age)
    if settings.dates:
        df = date_features(df, settings.dates)
    return RuleValidator(df, settings.validity_rules())


def normalize_flags(
    df: DataFrame,
    names: Sequence[str],
    yes: Sequence[str] = text.YES_WORDS,
    no: Sequence[str] = text.NO_WORDS,
) -> DataFrame:
    """Parse yes/no strings as booleans, with null for unrecognized values. Boolean columns are unchanged."""
    names = _non_boolean_flag_columns(df, names)
    # Use a single array transform: one expression per flag would push the generated code past the JVM's size limit.
    parsed_df = df.withColumn(
        "_flags",
        F.transform(_as_texts(names), lambda flag: text.parse_flag(flag, yes, no)),
    )
    return parsed_df.withColumns(
        {name: F.expr(f"get(_flags, {i})") for i, name in enumerate(names)}
    ).drop("_flags")


def merge_flags(df: DataFrame, flag: CombinedFlag) -> DataFrame:
    """Replace boolean columns with their three-valued OR, which is null if no input is true and any is null."""
    if not has_columns(df, flag.inputs, "merge_flags"):
        return df
    merged_df = df.withColumn(flag.name, F.expr(" OR ".join(map(quoted, flag.inputs))))
    return merged_df.drop(*[name for name in flag.inputs if name != flag.name])


def add_any_flag(df: DataFrame, flag: CombinedFlag) -> DataFrame:
    """Add the logical OR of the existing input columns, treating null as false. The input columns are kept."""
    if not (input_cols := existing_columns(df, flag.inputs, "any_flag")):
        return df
    return df.withColumn(
        flag.name, F.expr(f"({' OR '.join(map(quoted, input_cols))}) IS TRUE")
    )


def parse_age(df: DataFrame, name: str) -> DataFrame:
    """Parse a free-text age column into a number of years."""
    if not has_columns(df, [name], "parse_age"):
        return df
    return df.withColumn(name, text.parse_age(_as_text(name)))


def date_features(df: DataFrame, features: DateFeatures) -> DataFrame:
    """Replace a date column with fractional months since the origin and the month (1-12); null if unparseable."""
    if not has_columns(df, [features.column], "date_features"):
        return df
    date_col = column(features.column)
    feature_cols = {
        features.elapsed_name: F.datediff(date_col, F.lit(features.origin.isoformat()))
        / DAYS_PER_MONTH,
        features.month_name: F.month(date_col),
    }
    return (
        df.withColumn(features.column, _as_date(df, features))
        .withColumns(feature_cols)
        .drop(features.column)
    )


def find_unparseable_values(
    df: DataFrame, settings: CleaningSettings, id_column: str
) -> DataFrame:
    """Return each flag, age and date value that fails to parse, with its count and lowest row id."""
    value = F.col("value")
    parsers = [
        (
            _non_boolean_flag_columns(df, settings.flags),
            text.parse_flag(value, settings.yes_words, settings.no_words),
        )
    ]
    if settings.age:
        parsers.append(
            (existing_columns(df, [settings.age], "parse_age"), text.parse_age(value))
        )
    if settings.dates and settings.dates.column not in columns_of_type(
        df, *_TIME_TYPES
    ):
        dates = settings.dates
        parsers.append(
            (
                existing_columns(df, [dates.column], "date_features"),
                text.parse_date(value, dates.pattern),
            )
        )
    names = [name for input_cols, _ in parsers for name in input_cols]
    failure_conditions = [
        F.col("column_name").isin(input_cols) & F.isnull(parsed)
        for input_cols, parsed in parsers
    ]
    # Aggregate first so that each distinct value is parsed once rather than once per row.
    return (
        df.select(
            column(id_column),
            F.posexplode(_as_texts(names)).alias("column_name", "value"),
        )
        .where("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(
            F.count("*").alias("n"),
            F.min(column(id_column)).alias(f"first_{id_column}"),
        )
        .withColumns(
            {
                "column_name": column_name_at(names, "column_name"),
                "value": pushdown_barrier(value),
            }
        )
        .where(reduce(or_, failure_conditions))
    )


def _non_boolean_flag_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    boolean_cols = columns_of_type(df, BooleanType)
    return [
        name
        for name in existing_columns(df, names, "normalize_flags")
        if name not in boolean_cols
    ]


def _as_text(name: str) -> Column:
    return F.expr(f"string({quoted(name)})")


def _as_texts(names: Sequence[str]) -> Column:
    return F.array(*map(_as_text, names)).cast("array<string>")


def _as_date(df: DataFrame, features: DateFeatures) -> Column:
    if features.column in columns_of_type(df, *_TIME_TYPES):
        return column(features.column).cast("date")
    return text.parse_date(_as_text(features.column), features.pattern)
