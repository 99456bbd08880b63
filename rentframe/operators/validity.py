"""Validation rules that set invalid values to null without dropping rows.

Each rule defines its predicate once. Cleaning, audit counts and the audit trail all derive from that predicate.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rentframe.functions.names import has_columns, column, columns_of_type
from rentframe.functions.text import parse_number
from rentframe.operators.selection import nan_to_null


@dataclass(frozen=True)
class Rule:
    """A validation rule, reported as `name`, that sets `column` to null in rows that violate it."""

    name: str
    column: str

    @property
    def inputs(self) -> tuple[str, ...]:
        """The columns that the rule reads."""
        return (self.column,)

    def is_broken(self, values: Mapping[str, Column], is_string: bool) -> Column:
        """Return the violation predicate over `values`, as cleaned by earlier rules.

        `is_string` indicates whether `column` is a string column.
        """
        raise NotImplementedError


class NotNegative(Rule):
    """Rejects negative values, including those stored as strings."""

    def is_broken(self, values: Mapping[str, Column], is_string: bool) -> Column:
        value = values[self.column]
        return (parse_number(value) if is_string else value) < 0


class NotZero(Rule):
    """Rejects numeric zero. String columns are not checked."""

    def is_broken(self, values: Mapping[str, Column], is_string: bool) -> Column:
        return F.lit(False) if is_string else values[self.column] == 0


@dataclass(frozen=True)
class AtMost(Rule):
    """Rejects values greater than the `limit` column. A null limit is not a violation."""

    limit: str

    @property
    def inputs(self) -> tuple[str, ...]:
        return (self.column, self.limit)

    def is_broken(self, values: Mapping[str, Column], is_string: bool) -> Column:
        return values[self.column] > values[self.limit]


class RuleValidator:
    """Applies rules in order to a batch or streaming DataFrame. Each rule sees the nulls set by earlier rules."""

    def __init__(self, df: DataFrame, rules: Sequence[Rule]):
        self.rows = nan_to_null(df)
        self.hits: list[tuple[Rule, Column]] = []
        self.valid_values: dict[str, Column] = {}
        string_names = columns_of_type(df, StringType)
        for rule in rules:
            if has_columns(df, rule.inputs, rule.name):
                values = {
                    name: self.valid_values.get(name, column(name))
                    for name in rule.inputs
                }
                violated = rule.is_broken(values, rule.column in string_names)
                self.hits.append((rule, violated))
                self.valid_values[rule.column] = F.when(violated, None).otherwise(
                    values[rule.column]
                )

    def cleaned(self) -> DataFrame:
        """Return the DataFrame with all invalid values set to null."""
        return self.rows.withColumns(self.valid_values)

    def breaks(self, rule_name: str) -> Column:
        """Return a predicate on `rows` that is true where any rule named `rule_name` is violated."""
        return reduce(
            or_,
            [violated for rule, violated in self.hits if rule.name == rule_name],
            F.lit(False),
        )

    def counts(self) -> DataFrame:
        """Return (rule, column_name, n_affected) for every rule, including those with no violations, in one pass."""
        counts = [
            _violation_struct(rule, F.count_if(violated))
            for rule, violated in self.hits
        ]
        counts_array = F.array(*counts).cast(
            "array<struct<rule: string, column_name: string, n_affected: bigint>>"
        )
        return self.rows.agg(counts_array.alias("counts")).select(F.inline("counts"))

    def violations(self, id_column: str) -> DataFrame:
        """Return (id, column_name, rule, old_value) for every value that a rule sets to null."""
        structs = [
            F.when(
                violated,
                _violation_struct(rule, column(rule.column).try_cast("double")),
            )
            for rule, violated in self.hits
        ]
        violations_array = F.array(*structs).cast(
            "array<struct<rule: string, column_name: string, old_value: double>>"
        )
        return (
            self.rows.select(column(id_column), F.inline(violations_array))
            .where("rule IS NOT NULL")
            .select(column(id_column), "column_name", "rule", "old_value")
        )


def _violation_struct(rule: Rule, value: Column) -> Column:
    return F.struct(F.lit(rule.name), F.lit(rule.column), value.alias("value"))
