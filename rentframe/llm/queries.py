"""Queries that take (spark, data_dir) and run each operator over a whole table with its production settings.

The data directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic) for a subset
of them, and `embeddings` (vec_id, embedding). Vocabulary files are read from TOKENIZER_DIR unless another directory
is given. Large operator outputs are returned as digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentframe.llm.bpe import load_codec, round_trip
from rentframe.llm.exact_dedup import find_exact_duplicates
from rentframe.llm.language_id import identify_languages
from rentframe.llm.language_model import score_texts
from rentframe.llm.near_duplicates import find_near_duplicates
from rentframe.llm.neighbours import nearest_neighbours
from rentframe.llm.packing import DocumentTokenizer, load_tokenizer, pack_documents
from rentframe.llm.quality import resample_by_quality
from rentframe.llm.sharding import assign_shards, shard_of
from rentframe.llm.toxicity import score_toxicity
from rentframe.sources.tables import read_table

WINDOW_TOKENS = 2048
END_OF_DOCUMENT_ID = 1
SHARDS = 16

# DuckDB SQL equivalent of `exact_copies`.
EXACT_COPIES_SQL = r"""
SELECT doc_id,
       min(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept,
       sha256(normalised) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalised FROM documents)
WINDOW copies AS (PARTITION BY normalised)
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a backoff model trained on 90% of the documents."""
    return score_texts(
        read_table(spark, data_dir, "documents"), held_out=_fold_index(10) == 0
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score from a model trained on 80% of the labels.

    `predicted` uses a fixed threshold of 0.5, and `flagged` uses the `threshold` of the document's language.
    """
    held_out = _fold_index(5) == 0
    train_labels = read_table(spark, data_dir, "labels").where(~held_out)
    return score_toxicity(
        read_table(spark, data_dir, "documents"), train_labels
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "threshold",
        "flagged",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in 2,048-token windows that match the corpus's source mixture."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"),
        packing_tokenizer(spark, tokenizer_dir),
        WINDOW_TOKENS,
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight for the high-quality target set, and whether resampling keeps it."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return resample_by_quality(documents, labels).drop("text_hash")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of matches with 5-gram similarity >= 0.8."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept by exact deduplication on whitespace-normalised text."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded bytes."""
    codec = load_codec(spark, _vocabulary_path(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    return round_trip(read_table(spark, data_dir, "documents"), codec).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by cosine similarity for each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings.where("vec_id % 50 = 0"), embeddings, k=5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and a reliability flag, training on two thirds of the documents."""
    return identify_languages(
        read_table(spark, data_dir, "documents"), held_out=_fold_index(3) == 1
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 16 shards, and its shard after resharding to 17."""
    text_bytes = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    metadata_columns = [
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    ]
    return assign_shards(
        read_table(spark, data_dir, "documents"), SHARDS, carry=metadata_columns
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )


def packing_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> DocumentTokenizer:
    """Load the tokenizer used to pack training windows."""
    return load_tokenizer(
        spark, _vocabulary_path(tokenizer_dir, "byte_bpe_50k.json"), END_OF_DOCUMENT_ID
    )


def _fold_index(num_folds: int) -> Column:
    """Assign a fold from the CRC-32 of `doc_id` as a string, so other tools can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _vocabulary_path(tokenizer_dir: str | None, filename: str) -> str:
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{filename}"
