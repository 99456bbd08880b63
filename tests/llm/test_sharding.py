"""Tests that jump consistent hashing matches the published algorithm and satisfies its invariants."""

import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from rentframe.llm.groups import with_group_min, with_preceding_total
from rentframe.llm.queries import document_shards
from rentframe.llm.sharding import (
    assign_shards,
    jump_hash,
    find_shard_moves,
    shard_of,
    write_shards,
)
from rentframe.sources.tables import create_small_table
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, sorted_rows
from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
    values,
)


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_jump_hash_matches_reference_implementation(spark, ansi):
    rng = random.Random(0)
    shard_counts = [1, 2, 16, 17, 1000, 2**31 - 1]
    keys = [
        0,
        1,
        -1,
        2**32 - 1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(1000)),
    ]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        keys_df = create_small_table(spark, [[key] for key in keys], "key long")
        actual = collect_sorted_rows(
            keys_df.select(
                "key",
                *[jump_hash(F.col("key"), num_shards) for num_shards in shard_counts],
            )
        )
    assert actual == sorted(
        (key, *[reference_jump_hash(key, num_shards) for num_shards in shard_counts])
        for key in keys
    )


def test_resharding_moves_proportional_share_of_rows_to_new_shards_only(spark):
    moves_pdf = find_shard_moves(spark.range(20_000).toDF("doc_id"), 16, 20).toPandas()
    assert set(moves_pdf.new_shard) == {16, 17, 18, 19} and len(
        moves_pdf
    ) == pytest.approx(20_000 * 4 / 20, rel=0.05)
    assert moves_pdf.shard.value_counts().tolist() == pytest.approx(
        [len(moves_pdf) / 16] * 16, rel=0.25
    )


def test_assigns_shard_and_slot_to_edge_case_rows_without_python_udfs(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, *((i, f"ñ{i}") for i in range(2000))]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = document_shards(spark, str(tmp_path))
    actual = result_df.collect()
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content), "key")
        for doc_id, content in encoded_docs
    ]
    assert sorted_rows([row[:4] for row in actual]) == sorted_rows(expected)
    assert all(row.grown_shard in (row.shard, 16) for row in actual)
    for shard in range(16):
        slots = sorted(row.slot for row in actual if row.shard == shard)
        assert slots == list(range(len(slots))) and 90 < len(slots) < 170
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    assert collect_sorted_rows(assign_shards(create_documents_df(spark, []), 16)) == []


def test_write_shards_preserves_rows(spark, tmp_path):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    write_shards(docs_df, f"{tmp_path}/shards", 4)
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert collect_sorted_rows(written_df.drop("shard")) == collect_sorted_rows(
        docs_df.drop("shard")
    )
    assert written_df.where(F.col("shard") != shard_of(F.col("doc_id"), 4)).isEmpty()


def test_skewed_group_is_distributed_across_partitions(spark, as_if_large):
    skewed_df = spark.range(40_000).withColumn("key", F.expr("id DIV 40000"))
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        prefix_sum_df = with_preceding_total(skewed_df, "key", F.lit(1), ["id"], "id")
        group_min_df = with_group_min(skewed_df, "key", "id", "id")
        assert sorted(values(prefix_sum_df, "before")) == list(range(40_000)) and set(
            values(group_min_df, "least")
        ) == {0}
        for result_df in (
            prefix_sum_df.where("before >= 0"),
            group_min_df.where("least = 0"),
        ):
            assert (
                max(values(result_df.groupBy(F.spark_partition_id()).count(), "count"))
                < 8_000
            )
