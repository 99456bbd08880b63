"""Self-join on the Jaccard similarity of word n-grams using MinHash LSH, without materializing the pairs.

1. Exact duplicates are collapsed into a single node.
2. Band hashes are shuffled into buckets. Nodes that share no bucket are done, so their text is never shuffled.
3. Near-duplicates share many buckets, so overlapping buckets are merged into a bucket group (the `venue` column),
   and each text is sent to a group only once.
4. Oversized groups are pruned of pairs that cannot match, then split into tiles of bounded size. Each tile verifies
   its candidate pairs on their full n-gram sets, and returns only each node's link count and one edge that
   preserves connectivity.
5. The duplicate classes are the connected components of those edges.

Each candidate pair is verified only once, in the group that owns its first shared band. Bucket sizes are not capped,
so counting the links among k distinct, mutually similar texts takes k * k / 2 comparisons, distributed across the
cluster. Computing only the classes takes linear time even then, since already connected texts need not be compared.
"""

from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentframe.functions.numbers import total
from rentframe.functions.planning import pushdown_barrier
from rentframe.llm.batches import (
    doc_id,
    map_texts,
    stage_with_small_batches,
    text_hash,
    sanitized_text,
)
from rentframe.llm.components import connected_components
from rentframe.llm.groups import dedup_priority, with_group_min
from rentframe.llm.minhash import Banding, jaccard_similarities, ngram_lists
from rentframe.operators.joins import Lookup
from rentframe.sources.workspace import staged

# A tile compares two sides (hash partitions of a group), each limited to about `side_rows` texts and this many bytes.
_MAX_SIDE_BYTES = 2 << 20

# Member states within a bucket group (the `camp` column). Two _ALOOF members can't reach the similarity threshold and
# two _SETTLED members are already in the same class, so only _OPEN members are compared within their own state.
# _GONE members are dropped.
_OPEN, _ALOOF, _SETTLED, _GONE = range(4)
_SIDE_COUNT_COLUMNS = {
    _OPEN: "open_sides",
    _ALOOF: "aloof_sides",
    _SETTLED: "settled_sides",
}

_TILE_KEYS = ["venue", "low_side", "high_side"]
_LINK_SCHEMA = "venue long, node long, root long, links long"


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    n: int = 5,
    recall: float = 0.9999,
    hashes: int = 192,
    count_links: bool = True,
    side_rows: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return (doc_id, class_id, n_links, class_size, kept, text_hash) per row; `n_links` only if `count_links` is set.

    Two rows are linked if their sets of lowercase word `n`-grams have a Jaccard similarity of at least `threshold`.
    There are no false positives. A pair exactly at the threshold is found with probability `recall`, and more similar
    pairs with higher probability. A text with fewer than `n` words, including a null or empty one, is a single n-gram
    and links only to texts with the same words. Exact duplicates and repeated rows are linked like any others.

    A class is a connected component of linked rows. Exactly one row per class is `kept`: the one with the smallest
    id, with nulls ordered last. Its id is the `class_id`.
    """
    banding = Banding.for_recall(threshold, recall, hashes)
    texts = docs.select(doc_id(), text_hash(), sanitized_text()).withColumn(
        "digest", _text_digest()
    )
    with_size = texts.withColumn("size", F.octet_length("text"))
    with_bands = map_texts(
        with_size, lambda batch: [banding.hashes(batch, n, seed)], "bands array<long>"
    )
    rows = stage_with_small_batches(
        with_bands.withColumn("row", F.monotonically_increasing_id())
    )
    nodes = staged(
        rows.groupBy("digest").agg(
            F.min("row").alias("node"),
            F.count("*").alias("copies"),
            F.min(dedup_priority("row")).alias("keeper"),
            F.first("size").alias("size"),
            F.first("bands").alias("bands"),
        )
    )
    members = _with_texts(staged(_guests(nodes)), texts)
    links = _find_verified_links(
        _CandidateBuckets(members.withColumn("camp", F.lit(_OPEN)), side_rows),
        n,
        threshold,
        count_links,
    )
    classes = _assign_duplicate_classes(rows, nodes, links)
    return classes if count_links else classes.drop("n_links")


class _CandidateBuckets:
    """The members of each bucket group, hash-partitioned into sides within each state.

    A tile is a pair of sides, or a single open side compared with itself.
    """

    def __init__(self, members: DataFrame, side_rows: int):
        def count_sides(condition: Column) -> Column:
            total_bytes = total(F.least("size", F.lit(_MAX_SIDE_BYTES)), condition)
            return F.ceil(
                F.greatest(
                    F.count_if(condition) / side_rows, total_bytes / _MAX_SIDE_BYTES
                )
            )

        layouts = members.groupBy("venue").agg(
            *[
                count_sides(F.col("camp") == state).alias(name)
                for state, name in _SIDE_COUNT_COLUMNS.items()
            ],
            F.max_by(
                "node", F.struct(-F.col("camp"), F.size("hosted"), "digest")
            ).alias("pivot"),
        )
        self._guests, self._side_rows = members, side_rows
        self._crowded = Lookup(
            layouts.where("open_sides > 1 OR aloof_sides + settled_sides > 0"),
            ["venue"],
        )

    def any_is_crowded(self) -> bool:
        return self._crowded.measure(F.expr("count_if(open_sides > 1)"))[0] > 0

    def all_tiles(self) -> DataFrame:
        """Replicate each member for every side it is compared with: all sides if open, else those of other states."""
        return (
            self._dealt()
            .withColumn("spared", F.expr(f"IF(camp = {_OPEN}, 0, own_sides)"))
            .withColumn(
                "meets", F.expr("open_sides + aloof_sides + settled_sides - spared")
            )
            .where("meets > 0")
            .withColumn("other", F.expr("explode(sequence(0, meets - 1))"))
            .withColumn(
                "other", F.expr("IF(other < first_side, other, other + spared)")
            )
            .withColumns(
                {
                    "low_side": F.least("side", "other"),
                    "high_side": F.greatest("side", "other"),
                }
            )
        )

    def pivot_tiles(self) -> DataFrame:
        """Build one tile per open side of an oversized group, adding the pivot: the open member in the most buckets."""
        sides = F.expr(
            "explode(IF(node = pivot, sequence(0, open_sides - 1), array(side)))"
        )
        open_members = (
            self._dealt()
            .where(f"open_sides > 1 AND camp = {_OPEN}")
            .withColumn("side", sides)
        )
        return open_members.withColumns(
            {"low_side": F.col("side"), "high_side": F.col("side")}
        )

    def settled_by(self, links: DataFrame) -> Self:
        """Return a copy in which members connected to their pivot by the `pivot_tiles` links are marked `_SETTLED`."""
        pivot_roots = (
            self._crowded.join(links, "left_semi", F.expr("node = pivot"))
            .select("venue", "root")
            .distinct()
        )
        connected = Lookup(pivot_roots, ["venue", "root"]).join(links, "left_semi")
        return self._with_moves(
            connected.select(
                "venue", "node", F.lit(_SETTLED).alias("moves_to")
            ).distinct()
        )

    def sifted(self, n: int, threshold: float) -> Self:
        """Return a copy with oversized groups pruned of candidates that only share boilerplate text.

        Let s be the fraction of a member's n-grams that also occur in another member. Its similarity to any other
        member is at most s, so it is dropped if s is below the threshold. The similarity of two members is at most
        the larger of their s / (2 - s) values, so members whose value is below the threshold are marked `_ALOOF`.
        """
        members = self._crowded.join(self._guests, "left_semi").select(
            "venue", "node", "text"
        )
        return self._with_moves(
            map_texts(
                members, lambda batch: [ngram_lists(batch, n)], "ngrams array<long>"
            )
            .withColumn("ngrams", pushdown_barrier(F.array_distinct("ngrams")))
            .withColumn("own", F.size("ngrams"))
            .select("venue", "node", "own", F.explode("ngrams").alias("ngram"))
            .groupBy("venue", "ngram")
            .agg(
                F.count("*").alias("holders"),
                F.min("node").alias("node"),
                F.min("own").alias("own"),
            )
            .where("holders = 1")
            .groupBy("venue", "node", "own")
            .agg(F.count("*").alias("private"))
            .where(F.expr("(own - private) / (own + private)") < threshold)
            .withColumn(
                "moves_to",
                F.when(F.expr("(own - private) / own") < threshold, _GONE).otherwise(
                    _ALOOF
                ),
            )
        )

    def _with_moves(self, state_updates: DataFrame) -> Self:
        joined = Lookup(
            state_updates.select("venue", "node", "moves_to"), ["venue", "node"]
        ).join(self._guests)
        members = joined.withColumn("camp", F.coalesce("moves_to", "camp")).drop(
            "moves_to"
        )
        return type(self)(members.where(F.col("camp") != _GONE), self._side_rows)

    def _dealt(self) -> DataFrame:
        return (
            self._crowded.join(self._guests)
            .fillna({"open_sides": 1, "aloof_sides": 0, "settled_sides": 0})
            .withColumn(
                "own_sides", F.get(F.array(*_SIDE_COUNT_COLUMNS.values()), "camp")
            )
            .withColumn(
                "first_side",
                F.expr("get(array(0, open_sides, open_sides + aloof_sides), camp)"),
            )
            .withColumn(
                "side", F.expr("first_side + pmod(xxhash64(digest), own_sides)")
            )
        )


def _text_digest() -> Column:
    return pushdown_barrier(F.unhex(F.sha2("text", 256)))


def _guests(nodes: DataFrame) -> DataFrame:
    """Return one row per node and bucket group, with `hosted` listing the bands whose buckets belong to that group.

    Each node is labelled with the smallest node id it shares a bucket with. A bucket's group id is the smallest
    label among its members.
    """
    node_buckets = nodes.select("node", F.posexplode("bands").alias("band", "bucket"))
    labelled = staged(
        with_group_min(node_buckets, "bucket", "node", spread_by="node", min_rows=2)
        .groupBy("node")
        .agg(
            F.min("least").alias("known"),
            F.collect_list(F.struct("band", "bucket")).alias("buckets"),
        )
    )
    return (
        with_group_min(
            labelled.select("node", "known", F.inline("buckets")),
            "bucket",
            "known",
            spread_by="node",
        )
        .groupBy("node", F.col("least").alias("venue"))
        .agg(F.collect_list("band").alias("hosted"))
        .join(nodes.drop("keeper"), "node")
    )


def _with_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    matched = Lookup(members.select("digest").distinct(), ["digest"]).join(
        texts.select("digest", "text"), "left_semi"
    )
    return staged(members.join(matched.distinct(), "digest"))


def _find_verified_links(
    buckets: _CandidateBuckets, n: int, threshold: float, count_links: bool
) -> DataFrame:
    """Run `_verify_tile` on every required tile and return the resulting links."""

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        by_tile = tiles.select(
            *_TILE_KEYS, "side", "node", "copies", "bands", "hosted", "text"
        ).groupBy(_TILE_KEYS)
        return staged(
            by_tile.applyInArrow(
                lambda tile: _verify_tile(tile, n, threshold), _LINK_SCHEMA
            )
        )

    if buckets.any_is_crowded():
        buckets = buckets.sifted(n, threshold)
    if count_links or not buckets.any_is_crowded():
        return verify_tiles(buckets.all_tiles())
    pivot_links = verify_tiles(buckets.pivot_tiles())
    return pivot_links.unionByName(
        verify_tiles(buckets.settled_by(pivot_links).all_tiles())
    )


def _verify_tile(tile: pa.Table, n: int, threshold: float) -> pa.Table:
    """Return a tile's linked nodes, each with its root (the smallest reachable node) and its number of linked rows."""
    left, right = _find_candidate_pairs(tile)
    if len(left):
        is_similar = (
            jaccard_similarities(tile["text"].combine_chunks(), left, right, n)
            >= threshold
        )
        left, right = left[is_similar], right[is_similar]
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    nodes = tile["node"].to_numpy()
    n_links = np.bincount(src, tile["copies"].to_numpy()[dst], len(nodes)).astype(
        np.int64
    )
    roots = nodes.copy()
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, src, roots[dst])
    return pa.table(
        {"venue": tile["venue"], "node": nodes, "root": roots, "links": n_links}
    ).filter(n_links > 0)


def _find_candidate_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of pairs across the tile's sides whose first shared band belongs to this bucket group."""
    bands = pc.list_flatten(tile["bands"]).to_numpy().reshape(len(tile), -1)
    owned_bands = tile["hosted"].combine_chunks()
    is_owned = np.zeros(bands.shape, bool)
    is_owned[owned_bands.value_parent_indices(), owned_bands.flatten()] = True
    sides = tile["side"].to_numpy()
    low = tile["low_side"][0].as_py()
    high = tile["high_side"][0].as_py()
    left = np.flatnonzero(sides == low)[:, None]
    right = np.flatnonzero(sides == high)
    matches = bands[left] == bands[right]
    is_candidate = (
        matches.any(axis=2)
        & is_owned[left, matches.argmax(axis=2)]
        & ((low != high) | (left < right))
    )
    left_idx, right_idx = np.nonzero(is_candidate)
    return left[left_idx, 0], right[right_idx]


def _assign_duplicate_classes(
    rows: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    """Assign each row to a duplicate class.

    Only nodes with a link or an exact duplicate are looked up. Every other row is a singleton class.
    """
    members = staged(
        nodes.select("node", "digest", "copies", "keeper")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .withColumn("links", F.zeroifnull("links") + F.col("copies") - 1)
        .where("links > 0")
        .join(connected_components(links.select("node", "root")), "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    classes = members.groupBy("root").agg(
        F.min("keeper").alias("keeper"), F.sum("copies").alias("class_size")
    )
    assignments = (
        Lookup(classes, ["root"])
        .join(members.select("digest", "root", "links"))
        .drop("root")
    )
    canonical = F.coalesce("keeper", dedup_priority("row"))
    return (
        Lookup(assignments, ["digest"])
        .join(rows)
        .select(
            "doc_id",
            canonical.doc_id.alias("class_id"),
            F.zeroifnull("links").alias("n_links"),
            F.coalesce("class_size", F.lit(1)).alias("class_size"),
            (F.col("row") == canonical.row).alias("kept"),
            "text_hash",
        )
    )
