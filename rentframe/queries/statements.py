"""Reference implementations of the queries in DuckDB SQL, over views named after the tables.

Tests compare each query with its reference statement. A SQL file declares its dependencies with directives such as
`-- uses: raw_ads, cleaned(dedup_rows)` and can then query them as tables. The parameterized form expands to
`cleaned.sql` with `dedup_rows` substituted for `$table`.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)\n", re.MULTILINE)


def has_statement(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return name in _read_sql_files()


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f'"{table}" AS (\n{sql})' for table, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }


def _resolve_dependencies(table: str) -> dict[str, str]:
    """Return the SQL for a table and its transitive dependencies, keyed by name in topological order."""
    name, _, argument = table.rstrip(")").partition("(")
    sql = _read_sql_files()[name].replace("$table", argument)
    ctes = _resolve_dependencies(argument) if argument else {}
    for dependency in (
        dependency
        for line in _USES_PATTERN.findall(sql)
        for dependency in line.split(", ")
    ):
        ctes |= _resolve_dependencies(dependency)
    for dependency in ctes:
        sql = sql.replace(dependency, f'"{dependency}"') if "(" in dependency else sql
    return ctes | {table: _USES_PATTERN.sub("", sql)}
