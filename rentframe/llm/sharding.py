"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only built-in Spark functions.

A key's shard depends only on the key and the number of shards, so there is no hash ring to maintain. Growing from
n shards to m moves a fraction 1 - n / m of the keys, all of them into the new shards.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentframe.functions.names import column
from rentframe.llm.groups import with_preceding_total
from rentframe.sources.workspace import checkpoint

# The multiplier of the algorithm's linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757
_LOW_32_BITS_MASK = 0xFFFFFFFF

# A key jumps about ln(num_shards) times. The probability that any 64-bit key reaches this limit is below 1e-30.
_MAX_JUMPS = 128


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a 64-bit key to a shard from 0 to `num_shards` - 1, matching the published algorithm."""
    if not 0 < num_shards < 1 << 31:
        raise ValueError(f"Can't make {num_shards} shards")

    def jump(state: Column, _: Column) -> Column:
        rng_state = _lcg_step(state.draw)
        next_shard = (state.target + 1) * (
            float(1 << 31) / (F.shiftrightunsigned(rng_state, 33) + 1)
        )
        return F.when(
            state.target < num_shards, _jump_state(rng_state, state.target, next_shard)
        ).otherwise(state)

    steps = F.array_repeat(F.lit(0), min(num_shards, _MAX_JUMPS))
    return F.aggregate(steps, _jump_state(key, F.lit(0), F.lit(0)), jump).shard.cast(
        "int"
    )


def shard_of(key: Column, num_shards: int) -> Column:
    """Return the shard for a key of any type. Keys that cast to the same string share a shard, as do null keys."""
    return jump_hash(F.xxhash64(key.cast("string")), num_shards)


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", carry: Sequence[Column] = ()
) -> DataFrame:
    """Return (key, *carry, shard, slot) per row. `slot` is the 0-based row number in the shard, in shuffled order.

    Rows with the same key, including null, share a shard. Numbering is distributed across tasks even for skewed keys.
    """
    keyed_rows = df.select(
        column(key).alias("key"), F.struct(column(key), *carry).alias("row")
    )
    sharded_rows = keyed_rows.withColumns(
        {
            "shard": shard_of(F.col("key"), num_shards),
            "serial": F.monotonically_increasing_id(),
        }
    )
    numbered_rows = with_preceding_total(
        checkpoint(sharded_rows), "shard", F.lit(1), order=["key"], spread_by="serial"
    )
    return numbered_rows.select("row.*", "shard", F.col("before").alias("slot"))


def find_shard_moves(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return (key, shard, new_shard) for the rows that move when the number of shards changes."""
    old_shard = shard_of(column(key), num_shards)
    new_shard = shard_of(column(key), new_num_shards)
    return df.select(
        column(key), old_shard.alias("shard"), new_shard.alias("new_shard")
    ).where("shard != new_shard")


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write `df` as Parquet to new `path`/shard=N partitions, replacing any existing `shard` column.

    Spark splits a large shard across multiple tasks and files according to its size.
    """
    sharded_rows = df.withColumn("shard", shard_of(column(key), num_shards))
    sharded_rows.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _jump_state(rng_state: Column, shard: Column, next_shard: Column) -> Column:
    fields = {"draw": rng_state, "shard": shard, "target": next_shard}
    return F.struct(*[value.cast("long").alias(name) for name, value in fields.items()])


def _lcg_step(rng_state: Column) -> Column:
    """Compute (rng_state * multiplier + 1) mod 2 ** 64 in 32-bit halves, because ANSI mode raises on overflow."""
    multiplier_high = (_LCG_MULTIPLIER >> 32) + 1
    multiplier_low = _LCG_MULTIPLIER - (multiplier_high << 32)
    state_high = F.shiftright(rng_state, 32)
    state_low = rng_state.bitwiseAND(_LOW_32_BITS_MASK)
    low_product = state_low * multiplier_low + 1
    high_product = (
        state_high * multiplier_low
        + state_low * multiplier_high
        + F.shiftright(low_product, 32)
    )
    return F.shiftleft(high_product, 32).bitwiseOR(
        low_product.bitwiseAND(_LOW_32_BITS_MASK)
    )
