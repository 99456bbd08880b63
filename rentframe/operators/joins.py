"""Join utilities not built into Spark: a skew-aware lookup, a Bloom filter, an id bitmap and an as-of join."""

from collections.abc import Sequence
from copy import copy
from functools import reduce
from itertools import accumulate
from operator import and_, or_
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from rentframe.functions.names import column, columns, columns_of_type, quoted
from rentframe.functions.planning import without_whole_stage_codegen
from rentframe.operators.sketches import frequent_values
from rentframe.sources.workspace import checkpoint

BROADCAST_BYTES_SETTING = "spark.rentframe.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

_MAX_SALTS = 1024

_BYTES_PER_BLOOM_WORD = 64
_MIN_BLOOM_WORDS = 1024

# Size of one broadcast table row holding 64 words of 64 bits.
_BYTES_PER_ID_BLOCK = 600


class Lookup:
    """A lookup table that is joined to larger DataFrames on `keys`.

    The table is checkpointed and its size estimated. If it fits within `spark.rentframe.broadcastBytes`, it is
    broadcast to avoid shuffling the larger side. Otherwise a shuffle join is used, with hot keys salted to
    reduce skew. Null keys match only if `match_nulls` is set. Set `known_small` for a small in-memory table
    to skip checkpointing and size estimation.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        match_nulls: bool = False,
        known_small: bool = False,
    ):
        self.keys = list(keys)
        self.table = table if known_small else checkpoint(table)
        self._null_safe = [
            key for key in keys if match_nulls and table.schema[key].nullable
        ]
        self._is_small: bool | None = known_small or None

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        if self._is_small is None:
            self.measure()
        return self._is_small

    def measure(self, *aggregates: Column) -> list:
        """Estimate the table's size and return the values of `aggregates`, computed in the same parallel pass."""
        size_bytes, *values = self.table.agg(
            _estimate_hash_table_bytes(self.table), *aggregates
        ).collect()[0]
        self._is_small = size_bytes <= _broadcast_bytes(self.table.sparkSession)
        return values

    def where(self, condition: Column | str) -> Self:
        """Return a filtered lookup without recomputing the table."""
        filtered = copy(self)
        filtered.table, filtered._is_small = (
            self.table.where(condition),
            self._is_small or None,
        )
        return filtered

    def join(
        self, df: DataFrame, how: str = "left", where: Column | None = None
    ) -> DataFrame:
        """Join `df` to the lookup table. `how` is left, inner, left_semi or left_anti.

        `where` is an additional join condition. Hot keys can't be detected in advance for a streaming
        DataFrame, so join each micro-batch instead if the table may be large.
        """
        keys, table = self.keys, self.table
        if not self.is_small and not df.isStreaming:
            df, table = self._salted(df)
            keys = [*keys, "_salt"]
        aliases = {key: f"_key{index}" for index, key in enumerate(keys)}
        table = table.withColumnsRenamed(aliases).hint(
            "broadcast" if self.is_small else "merge"
        )
        key_conditions = [
            F.expr(f"{quoted(key)} {'<=>' if key in self._null_safe else '='} {alias}")
            for key, alias in aliases.items()
        ]
        join_condition = reduce(
            and_, key_conditions if where is None else [*key_conditions, where]
        )
        return df.join(table, join_condition, how).drop("_salt", *aliases.values())

    def join_common_first(self, df: DataFrame, frequency_col: str) -> DataFrame:
        """Left join `df` to a lookup table that has one row per key and each key's frequency in `frequency_col`.

        If the table is too large to broadcast, its most frequent keys are broadcast and only the remaining rows are
        shuffled. The cost of a long tail of rare keys is then proportional to its row count.
        """
        if self.is_small or df.isStreaming:
            return self.join(df)
        log_bucket = F.floor(F.log2(column(frequency_col) + 1))
        max_bytes = _broadcast_bytes(df.sparkSession)
        sizes = sorted(
            self.table.groupBy(log_bucket)
            .agg(_estimate_hash_table_bytes(self.table))
            .collect(),
            reverse=True,
        )
        if not (
            n_broadcast := sum(
                total_bytes <= max_bytes
                for total_bytes in accumulate(size for _, size in sizes)
            )
        ):
            return self.join(df)
        is_common = log_bucket >= sizes[n_broadcast - 1][0]
        common_lookup = self.where(is_common)
        common_lookup._is_small = True
        joined_df = common_lookup.join(df)
        null_key_conditions = [
            column(key).isNull() for key in self.keys if key not in self._null_safe
        ]
        is_resolved = reduce(
            or_, null_key_conditions, column(frequency_col).isNotNull()
        )
        rare_df = self.where(~is_common).join(
            joined_df.where(~is_resolved).select(columns(df.columns))
        )
        return joined_df.where(is_resolved).unionByName(rare_df)

    def _salted(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Salt the hot keys in `df` and replicate the matching lookup rows for every salt value.

        A key is hot if it would fill a partition by itself, so there are at most twice as many hot keys as salts.
        The salt is derived from the input partition id, which is stable across task retries.
        """
        n_salts = min(shuffle_partitions(df.sparkSession), _MAX_SALTS)
        typed_keys = [
            column(key).cast(self.table.schema[key].dataType) for key in self.keys
        ]
        key_hash = F.xxhash64(*typed_keys)
        hot_keys_df = frequent_values(
            df.select(key_hash.alias("key")), ["key"], share=1 / n_salts
        )
        is_hot = key_hash.isin([int(row.value) for row in hot_keys_df.collect()])
        table_salts = F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
        return (
            df.withColumn(
                "_salt", F.when(is_hot, F.spark_partition_id() % n_salts).otherwise(0)
            ),
            self.table.withColumn("_salt", F.explode(table_salts)),
        )


class BloomFilter:
    """A Bloom filter over a table's 64-bit `key_hash`, used to rule out non-matching rows without a shuffle.

    It is stored as a table of 64-bit words sized for broadcast. Adding keys only raises the false positive rate.
    """

    def __init__(self, table: DataFrame, key_hash: Column):
        self._size = max(
            _broadcast_bytes(table.sparkSession) // _BYTES_PER_BLOOM_WORD,
            _MIN_BLOOM_WORDS,
        )
        words_df = (
            self._with_bits(table, key_hash)
            .groupBy("_word")
            .agg(F.bit_or("_bits").alias("_set"))
        )
        self._words = Lookup(checkpoint(words_df), ["_word"], known_small=True)

    def split(self, df: DataFrame, key_hash: Column) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches."""
        probed_df = self._words.join(self._with_bits(df, key_hash))
        # Use `<=>`: with `=`, Catalyst would infer an IsNotNull filter that recomputes the hash.
        might_match = F.expr("(ifnull(_set, 0) & _bits) <=> _bits")
        input_cols = columns(df.columns)
        return probed_df.where(might_match).select(input_cols), probed_df.where(
            ~might_match
        ).select(input_cols)

    def _with_bits(self, df: DataFrame, key_hash: Column) -> DataFrame:
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
        word_index_sql = f"pmod(shiftright(_hash, 18), {self._size})"
        hashed_df = df.withColumn("_hash", without_whole_stage_codegen(key_hash))
        return hashed_df.withColumns(
            {"_word": F.expr(word_index_sql), "_bits": F.expr(bitmask_sql)}
        )


class IdBitmap:
    """A broadcast bitmap of a table's ids, used for exact membership filtering without a shuffle.

    The ids must come from a DataFrame for which `suits` returns True.
    """

    def __init__(self, table: DataFrame, id_column: str):
        self._id = _as_long(id_column)
        blocks_df = (
            _build_bitmap_words(table, id_column)
            .groupBy(F.expr("shiftright(word, 6) AS _block"))
            .agg(
                F.expr(
                    "map_from_entries(collect_list(struct(word & 63, bits))) AS words"
                )
            )
            .selectExpr(
                "_block",
                "transform(sequence(0L, 63L), at -> ifnull(try_element_at(words, at), 0L)) AS _words",
            )
        )
        self._blocks = Lookup(checkpoint(blocks_df), ["_block"], known_small=True)

    @staticmethod
    def suits(df: DataFrame, id_column: str | None) -> bool:
        """Return whether the ids are unique, non-null integers whose bitmap is small enough to broadcast."""
        return (
            id_column in columns_of_type(df, IntegralType)
            and IdBitmap.measure(df, id_column)[1]
        )

    @staticmethod
    def measure(df: DataFrame, id_column: str | None) -> tuple[int, bool]:
        """Return the row count and the result of the `suits` check, computed in a single scan."""
        if id_column not in columns_of_type(df, IntegralType):
            return df.count(), False
        counts = [
            "count_if(n != ifnull(bit_count(bits), 0))",
            "count(DISTINCT shiftright(word, 6))",
        ]
        n_rows, n_invalid_words, n_blocks = (
            _build_bitmap_words(df, id_column)
            .selectExpr("ifnull(sum(n), 0)", *counts)
            .first()
        )
        return (
            n_rows,
            not n_invalid_words
            and n_blocks * _BYTES_PER_ID_BLOCK <= _broadcast_bytes(df.sparkSession),
        )

    def members(self, df: DataFrame) -> DataFrame:
        """Return the rows whose id is in the bitmap."""
        is_set = F.expr(
            f"getbit(get(_words, int(shiftright({self._id}, 6) & 63)), int({self._id} & 63)) = 1"
        )
        keyed_df = df.withColumn("_block", F.expr(f"shiftright({self._id}, 12)"))
        return self._blocks.join(keyed_df, "left_semi", is_set).drop("_block")


def join_as_of(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    as_of_col: str,
    version_cols: Sequence[str],
) -> DataFrame:
    """Join each left row to the latest right row with matching keys and a timestamp at or before `as_of_col`.

    The first of `version_cols` is the right side's timestamp, and the rest are tie-breakers. Both sides are
    unioned and sorted by time to avoid a range join. Each key is sorted in a single task, so deduplicate
    `left_df` first and join the result back to the large table.
    """
    payload = F.struct(*columns(name for name in right_df.columns if name not in keys))
    versions_df = right_df.dropna(
        subset=[quoted(name) for name in (*keys, version_cols[0])]
    ).select(
        *columns(keys),
        column(version_cols[0]).alias("_time"),
        F.struct(*columns(version_cols)).alias("_version"),
        payload.alias("_record"),
    )
    timeline_df = left_df.withColumn("_time", column(as_of_col)).unionByName(
        versions_df, allowMissingColumns=True
    )
    running_window = (
        Window.partitionBy(columns(keys))
        .orderBy("_time", F.asc_nulls_last("_version"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline_df.withColumn(
            "_record", F.last("_record", ignorenulls=True).over(running_window)
        )
        .where("_version IS NULL")
        .select(*columns(left_df.columns), "_record.*")
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def _broadcast_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def _as_long(name: str) -> str:
    return f"bigint({quoted(name)})"


def _build_bitmap_words(df: DataFrame, id_column: str) -> DataFrame:
    """Return (word, bits, n): the word index, bitmask of ids present and row count for each range of 64 ids."""
    id_sql = _as_long(id_column)
    grouped = df.groupBy(F.expr(f"shiftright({id_sql}, 6) AS word"))
    return grouped.agg(
        F.expr(f"bit_or(shiftleft(1L, int({id_sql} & 63))) AS bits"),
        F.count("*").alias("n"),
    )


def _estimate_hash_table_bytes(table: DataFrame) -> Column:
    """Return an aggregate expression that estimates the table's size in bytes as a join hash table."""
    size_terms = [f"{32 + 8 * len(table.columns)}L"]
    for name, data_type in table.dtypes:
        if data_type in ("string", "binary"):
            size_terms.append(f"ifnull(octet_length({quoted(name)}), 0)")
        elif data_type.startswith(("struct", "array", "map")):
            size_terms.append(f"ifnull(octet_length(to_json({quoted(name)})), 0)")
    return F.expr(f"ifnull(sum({' + '.join(size_terms)}), 0)")
