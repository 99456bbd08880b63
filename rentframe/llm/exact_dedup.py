"""Exact deduplication through an extendible-hash index on shared files, with built-in functions only.

A text's key is the start of its SHA-256. The index is two Parquet tables:

- `directory` has a slot for every key prefix as long as its depth, which names the bucket of those keys. An
  overfull bucket splits on its next bit, and the directory doubles when it has no bit left to tell the halves apart.
- `pages` holds the buckets. Each task owns a range of them. Different texts with the same key form a chain.

A hash never decides that two texts are equal: where rows share a key, their bytes are compared. A text that is
alone with its key needs no comparison, so its entry holds only its id, and most text is never copied.

`find_copies` builds the index of a corpus, and `find_in_index` looks later batches up in it.
"""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentframe.functions.planning import pushdown_barrier
from rentframe.llm.batches import doc_id, text_hash
from rentframe.llm.groups import dedup_priority
from rentframe.operators.joins import Lookup, shuffle_partitions
from rentframe.sources.workspace import checkpoint, staged

# The runs of white space that aren't a single space already.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

_KEY_DIGITS = 15
_ROWS_PER_SALT = 128


@dataclass(frozen=True)
class HashDirectory:
    """A table of (slot, local_depth, bucket) with 2 ** `depth` slots. A bucket is named by its lowest key."""

    slots: DataFrame
    depth: int
    key_bits: int

    @classmethod
    def grow(cls, keys: DataFrame, key_bits: int, capacity: int) -> Self:
        """The directory that results from inserting the distinct `keys` into buckets of `capacity` keys.

        The order of insertion doesn't matter to an extendible hash, so all splits are worked out together. It
        starts at the depth that evenly spread keys would need, and doubles while a slot is overfull.
        """
        depth = min((max(keys.count() - 1, 0) // capacity).bit_length(), key_bits)
        while True:
            loads = keys.groupBy(
                F.shiftright("key", key_bits - depth).alias("slot")
            ).count()
            if loads.where(F.col("count") > capacity).isEmpty():
                break
            depth += 1
        # A prefix is written with a leading 1, which keeps prefixes of different lengths apart.
        prefix = F.expr(
            f"explode(transform(sequence(0, {depth}), cut -> shiftright(slot + {1 << depth}L, cut)))"
        )
        split = (
            loads.withColumn("prefix", prefix)
            .groupBy("prefix")
            .agg(F.sum("count").alias("load"))
        )
        slots = (
            keys.sparkSession.range(1 << depth)
            .toDF("slot")
            .withColumn("prefix", prefix)
        )
        lowest_key = f"shiftleft(shiftright(slot, {depth} - local_depth), {key_bits} - local_depth)"
        slots = (
            Lookup(split.where(F.col("load") > capacity), ["prefix"])
            .join(slots)
            .groupBy("slot")
            .agg(F.count("load").cast("int").alias("local_depth"))
            .withColumn("bucket", F.expr(lowest_key))
        )
        return cls(slots, depth, key_bits)

    def locate(self, rows: DataFrame) -> DataFrame:
        """Add the `bucket` of the column `key`."""
        slotted = rows.withColumn(
            "slot", F.shiftright("key", self.key_bits - self.depth)
        )
        return (
            Lookup(self.slots.select("slot", "bucket"), ["slot"])
            .join(slotted, "inner")
            .drop("slot")
        )


def normalised_text() -> Column:
    """The text with one space for each run of ASCII white space; empty for null."""
    return F.regexp_replace(
        F.coalesce(F.col("text").cast("string"), F.lit("")),
        _IRREGULAR_WHITESPACE_PATTERN,
        " ",
    )


def find_exact_duplicates(
    docs: DataFrame,
    index_folder: str | None = None,
    bucket_capacity: int = 1024,
    key_bits: int = 4 * _KEY_DIGITS,
) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256, text_hash) for each row.

    Texts are equal if their `normalised_text` is, so null and empty texts form one group. Of each group exactly
    one row is kept, even if it is repeated: that with the smallest id, or with a null id if there is no other.
    The index goes to `index_folder`, which must be new, or else to the shared working folder.
    """
    if bucket_capacity < 1 or not 0 < key_bits <= 4 * _KEY_DIGITS:
        raise ValueError(
            f"Buckets hold at least one key, of 1 to {4 * _KEY_DIGITS} bits"
        )

    def stored(table: DataFrame, name: str) -> DataFrame:
        if index_folder is None:
            return staged(table)
        table.write.parquet(f"{index_folder}/{name}")
        return docs.sparkSession.read.schema(table.schema).parquet(
            f"{index_folder}/{name}"
        )

    hashed = _hash_documents(docs, key_bits)
    keys = checkpoint(_count_rows_per_key(hashed))
    directory = HashDirectory.grow(keys, key_bits, bucket_capacity)
    directory = replace(
        directory,
        slots=stored(
            directory.slots.withColumn("key_bits", F.lit(key_bits)), "directory"
        ),
    )
    entries = directory.locate(
        staged(_keep_body_for_shared_keys(hashed, keys.where("key_rows > 1")))
    )
    return _probe(
        entries, stored(_build_index_pages(entries), "pages"), "inner"
    ).select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keeper.row")).alias("kept"),
        "text_sha256",
        "text_hash",
    )


def find_in_index(
    arrivals: DataFrame, indexed: DataFrame, index_folder: str
) -> DataFrame:
    """(doc_id, known, keep_id, group_size, text_sha256, text_hash) for each row of `arrivals`.

    `index_folder` holds the index that `find_copies` made of the documents `indexed`. A row is `known` if these have
    its text. `keep_id` and `group_size` then describe that group, and are otherwise null and 0. Arrivals are not
    compared with one another. Of the indexed texts, only those whose key an arrival has are hashed again or moved.
    """
    slots, pages = (
        arrivals.sparkSession.read.parquet(f"{index_folder}/{name}")
        for name in ("directory", "pages")
    )
    last_slot, key_bits = slots.agg(F.max("slot"), F.max("key_bits")).first()
    directory = HashDirectory(slots, last_slot.bit_length(), key_bits)
    hashed = _hash_documents(arrivals, key_bits)
    wanted = Lookup(directory.locate(_count_rows_per_key(hashed)), ["bucket", "key"])
    chains = staged(wanted.join(pages.drop("salts"), "inner"))
    entries = directory.locate(
        staged(_keep_body_for_shared_keys(hashed, chains.where("link = 1")))
    )
    return _probe(
        entries, _fill_missing_bodies(chains, indexed, key_bits), "left"
    ).select(
        "doc_id",
        F.isnotnull("keeper").alias("known"),
        F.col("keeper.doc_id").alias("keep_id"),
        F.zeroifnull("group_size").alias("group_size"),
        "text_sha256",
        "text_hash",
    )


def _hash_documents(docs: DataFrame, key_bits: int) -> DataFrame:
    digits = F.conv(F.substring("text_sha256", 1, _KEY_DIGITS), 16, 10).cast("long")
    return (
        docs.select(
            doc_id(), text_hash(), pushdown_barrier(normalised_text()).alias("body")
        )
        .withColumn("text_sha256", pushdown_barrier(F.sha2("body", 256)))
        .withColumn("key", F.shiftright(digits, 4 * _KEY_DIGITS - key_bits))
    )


def _count_rows_per_key(hashed: DataFrame) -> DataFrame:
    """Each key with its number of rows, and over how many `salts` those are spread."""
    salts = F.least(
        F.ceil(F.col("key_rows") / _ROWS_PER_SALT),
        F.lit(shuffle_partitions(hashed.sparkSession)),
    )
    return (
        hashed.groupBy("key")
        .agg(F.count("*").alias("key_rows"))
        .withColumn("salts", salts)
    )


def _keep_body_for_shared_keys(hashed: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep `body` only for the `keys` at which there is another text to compare it with."""
    contested = Lookup(keys.select("key", "salts"), ["key"])
    return contested.join(hashed).withColumns(
        {
            "body": F.when(F.col("salts").isNotNull(), F.col("body"))
            .otherwise("")
            .cast("binary"),
            "salts": F.coalesce("salts", F.lit(1)),
            "row": F.monotonically_increasing_id(),
        }
    )


def _build_index_pages(entries: DataFrame) -> DataFrame:
    """One link of a chain for each distinct text. Copies collapse before they are sent to their bucket's owner."""
    chain = Window.partitionBy("bucket", "key").orderBy("keeper")
    return (
        entries.groupBy("bucket", "key", "salts", "body")
        .agg(
            F.min(dedup_priority("row")).alias("keeper"),
            F.count("*").alias("group_size"),
        )
        .repartitionByRange("bucket")
        .withColumn("link", F.row_number().over(chain))
    )


def _fill_missing_bodies(
    chains: DataFrame, indexed: DataFrame, key_bits: int
) -> DataFrame:
    """Whole chains, in which an entry that holds only its id has been given the bytes of its document."""
    chains = chains.withColumn(
        "alone", F.sum("group_size").over(Window.partitionBy("key")) == 1
    )
    lone = Lookup(chains.where("alone").drop("body"), ["key"])
    owners = Lookup(
        lone.table.select("keeper.doc_id").distinct(), ["doc_id"], match_nulls=True
    )
    bodies = _hash_documents(
        owners.join(indexed.select(doc_id(), "text"), "left_semi"), key_bits
    )
    fetched = lone.join(
        bodies.select("key", F.col("body").cast("binary").alias("body")), "inner"
    )
    return fetched.unionByName(chains.where("NOT alone"))


def _probe(entries: DataFrame, pages: DataFrame, how: str) -> DataFrame:
    """Find each row's link in the chain of its key by comparing bytes. A much-copied link is met in many tasks."""
    probes = entries.withColumn("salt", F.pmod(F.xxhash64("row"), F.col("salts")))
    links = pages.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    )
    return probes.join(links, ["bucket", "key", "salt", "body"], how)
