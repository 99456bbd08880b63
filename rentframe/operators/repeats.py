"""Duplicate detection and deduplication.

Strings are compared exactly, nulls compare equal, and NaN is treated as null. All operations use aggregates rather
than windows, so partial aggregation combines any number of duplicates within each task before the shuffle.
Where the full row is not needed, 128 bits of its SHA-256 digest are shuffled instead.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from rentframe.functions.names import column, columns, columns_of_type, quoted
from rentframe.functions.numbers import total
from rentframe.functions.planning import without_whole_stage_codegen
from rentframe.operators.joins import IdBitmap, Lookup, BloomFilter
from rentframe.operators.ordering import group_rows_per_task
from rentframe.operators.selection import nan_to_null
from rentframe.sources.workspace import staged

DUPLICATE_COUNT = "n_copies"

# As with numbers, values of these types are equal if and only if their string representations are equal.
_PLAIN_TYPES = ("string", "boolean", "date", "timestamp_ntz")


def deduplicate_with_counts(df: DataFrame, id_column: str | None = None) -> DataFrame:
    """Deduplicate on all non-id columns, keeping the lowest id and adding the group size as `n_copies`.

    Costs the same as `deduplicate`, plus shuffling at most one full row per group that has duplicates.
    """
    group_full_rows, can_filter_by_id = _choose_dedup_strategy(df, id_column)
    if group_full_rows:
        return _group_by_content(nan_to_null(df), id_column)
    if not can_filter_by_id:
        return _deduplicate_hash_matches(df, id_column)
    normalized_df = _normalize_like_group_by(nan_to_null(df), id_column)
    min_ids_df = staged(_min_id_per_digest(df, id_column))
    duplicates = Lookup(min_ids_df.where(F.col(DUPLICATE_COUNT) > 1), [id_column])
    unique_df = (
        IdBitmap(min_ids_df.where(F.col(DUPLICATE_COUNT) == 1), id_column)
        .members(normalized_df)
        .withColumn(DUPLICATE_COUNT, F.expr("1L"))
    )
    return duplicates.join(
        IdBitmap(duplicates.table, id_column).members(normalized_df), "inner"
    ).unionByName(unique_df)


def deduplicate(df: DataFrame, id_column: str | None = None) -> DataFrame:
    """Deduplicate on all non-id columns, keeping the row with the lowest id.

    Pass a materialized DataFrame, as it is scanned several times. For large tables, only digests and ids are
    shuffled, regardless of the number of duplicates, and rows are filtered within their existing partitions. This
    requires ids suitable for an `IdBitmap` and string, numeric, boolean or date columns. Otherwise, candidate
    duplicates are shuffled as full rows.
    """
    group_full_rows, can_filter_by_id = _choose_dedup_strategy(df, id_column)
    if group_full_rows:
        return _group_by_content(nan_to_null(df), id_column).drop(DUPLICATE_COUNT)
    if not can_filter_by_id:
        return _deduplicate_hash_matches(df, id_column).drop(DUPLICATE_COUNT)
    return _normalize_like_group_by(
        nan_to_null(IdBitmap(_min_id_per_digest(df, id_column), id_column).members(df)),
        id_column,
    )


def deduplicate_and_project(
    df: DataFrame,
    id_column: str | None,
    project: Callable[[DataFrame], DataFrame],
    names: Sequence[str],
) -> DataFrame:
    """Return the columns `names` of `project(deduplicate(df))`. `project` must be a row-wise transformation.

    Only those columns and a digest are shuffled. The id column is shuffled only if it is in `names`.
    """
    id_names = [name for name in names if name == id_column]
    content_names = [name for name in names if name != id_column]
    projected_df = project(
        nan_to_null(df).withColumn("_digest", _row_digest(df, id_column))
    )
    min_ids = [F.min(column(name)).alias(name) for name in id_names]
    return (
        projected_df.groupBy("_digest", *columns(content_names))
        .agg(F.count("*"), *min_ids)
        .select(columns(names))
    )


def duplicate_count(df: DataFrame) -> DataFrame:
    """Return a single row with the total, distinct and duplicate row counts."""
    counts_df = df.groupBy(_row_digest(df, None)).count()
    totals_df = counts_df.agg(
        total(F.col("count")).alias("n_rows"), F.count("*").alias("n_distinct")
    )
    return totals_df.withColumn("n_duplicates", F.expr("n_rows - n_distinct"))


def fingerprint(df: DataFrame, names: Sequence[str]) -> Column:
    """Return a SHA-256 digest of the given columns, which identifies a row after its raw values are dropped.

    Values are hashed as a JSON array to distinguish nulls from empty strings and preserve field boundaries.
    """
    dtypes = dict(df.dtypes)
    return F.expr(
        f"unhex(sha2(to_json(array({', '.join(_cast_to_string_sql(name, dtypes[name]) for name in names)})), 256))"
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, defined as the greatest by the `order` columns."""
    non_key_names = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*columns(non_key_names)), F.struct(*columns(order)))
    return (
        df.groupBy(columns(keys))
        .agg(latest.alias("_latest"))
        .select(*columns(keys), "_latest.*")
    )


def _choose_dedup_strategy(df: DataFrame, id_column: str | None) -> tuple[bool, bool]:
    """Return whether to group full rows and whether rows can be filtered by id, using a single scan of the ids."""
    if df.isStreaming:
        return True, False
    numeric_names = columns_of_type(df, NumericType)
    has_plain_types = all(
        name in numeric_names or dtype in _PLAIN_TYPES for name, dtype in df.dtypes
    )
    n_rows, can_filter_by_id = (
        IdBitmap.measure(df, id_column) if has_plain_types else (df.count(), False)
    )
    return n_rows <= group_rows_per_task(df.sparkSession), can_filter_by_id


def _min_id_per_digest(df: DataFrame, id_column: str) -> DataFrame:
    digests_df = df.select(
        column(id_column),
        without_whole_stage_codegen(_row_digest(df, id_column)).alias("_digest"),
    )
    min_id = F.min(column(id_column)).alias(id_column)
    return (
        digests_df.groupBy("_digest")
        .agg(min_id, F.count("*").alias(DUPLICATE_COUNT))
        .drop("_digest")
    )


def _deduplicate_hash_matches(df: DataFrame, id_column: str | None) -> DataFrame:
    """Shuffle and compare full rows only for candidate duplicates, since a row with a unique hash has no duplicate."""
    normalized_df = nan_to_null(df)
    dtypes = _content_types(df, id_column)
    hashable_names = [
        name
        for name, dtype in dtypes.items()
        if "map<" not in dtype and "collate" not in dtype
    ]
    row_hash = F.xxhash64(F.lit(0), *columns(hashable_names))
    duplicate_hashes_df = (
        normalized_df.groupBy(row_hash.alias("hash")).count().where("count > 1")
    )
    candidates_df, unique_df = BloomFilter(duplicate_hashes_df, F.col("hash")).split(
        normalized_df, row_hash
    )
    unique_df = _normalize_like_group_by(unique_df, id_column).withColumn(
        DUPLICATE_COUNT, F.expr("1L")
    )
    return _group_by_content(candidates_df, id_column).unionByName(unique_df)


def _normalize_like_group_by(df: DataFrame, id_column: str | None) -> DataFrame:
    """Match the grouped output: put the id column first and normalize -0.0 to 0.0 by adding zero."""
    id_names = [id_column] if id_column else []
    dtypes = _content_types(df, id_column)
    float_cols = {
        name: F.expr(f"{quoted(name)} + {dtype}(0)")
        for name, dtype in dtypes.items()
        if dtype in ("double", "float")
    }
    return df.withColumns(float_cols).select(columns([*id_names, *dtypes]))


def _group_by_content(df: DataFrame, id_column: str | None) -> DataFrame:
    id_names = [id_column] if id_column else []
    content_sql = ", ".join(quoted(name) for name in df.columns if name != id_column)
    # A single struct key is hashed and compared as a block of bytes, which is faster than one key per column.
    return (
        df.select(*columns(id_names), F.expr(f"struct({content_sql}) AS _content"))
        .groupBy("_content")
        .agg(
            F.count("*").alias(DUPLICATE_COUNT),
            *[F.min(column(name)).alias(name) for name in id_names],
        )
        .select(*columns(id_names), "_content.*", DUPLICATE_COUNT)
    )


def _row_digest(df: DataFrame, id_column: str | None) -> Column:
    """Return a 128-bit digest of the non-id columns.

    The pipe is an escape character: `|,` separates fields, `|0` encodes null and `||` is a literal pipe.
    """
    string_exprs = [
        _cast_to_string_sql(name, dtype)
        for name, dtype in _content_types(df, id_column).items()
    ]
    fields = [
        F.expr(f"ifnull(replace({expr}, '|', '||'), '|0')") for expr in string_exprs
    ]
    return F.unhex(F.substring(F.sha2(F.concat_ws("|,", *fields), 256), 1, 32))


def _content_types(df: DataFrame, id_column: str | None) -> dict[str, str]:
    return {name: dtype for name, dtype in df.dtypes if name != id_column}


def _cast_to_string_sql(name: str, dtype: str) -> str:
    # Adding zero normalizes -0.0 to 0.0.
    return (
        f"string(nanvl({quoted(name)}, NULL) + 0)"
        if dtype in ("double", "float")
        else f"string({quoted(name)})"
    )
