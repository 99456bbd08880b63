"""Pipeline that filters, deduplicates and packs raw documents into training windows.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

DATA_DIR contains the `documents` and `labels` tables, and OUTPUT is a new directory for the packed document chunks.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory, and processes the full output of the
previous stage. All but the last return rows of `docs` unchanged, including any extra columns. Null text is treated as
empty, duplicate rows pass or fail the filters together and are then deduplicated, and empty input gives empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from rentframe.llm.exact_dedup import find_exact_duplicates
from rentframe.llm.near_duplicates import find_near_duplicates
from rentframe.llm.packing import pack_documents
from rentframe.llm.quality import resample_by_quality
from rentframe.llm.queries import WINDOW_TOKENS, packing_tokenizer
from rentframe.llm.toxicity import score_toxicity
from rentframe.llm.verdicts import keep_representatives, remove_rejected
from rentframe.session import build_session
from rentframe.sources.tables import read_table, write_table
from rentframe.sources.workspace import new_staging_path, staging_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score at or above the toxicity threshold for their language."""
    return remove_rejected(
        docs, score_toxicity(docs, read_table(spark, sf_dir, "labels")).where("flagged")
    )


def remove_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents not selected by quality-based importance resampling."""
    return remove_rejected(
        docs,
        resample_by_quality(docs, read_table(spark, sf_dir, "labels")).where(
            "NOT kept"
        ),
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the smallest ID."""
    return keep_representatives(docs, find_exact_duplicates(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster (linked by 5-gram similarity >= 0.8)."""
    return keep_representatives(docs, find_near_duplicates(docs, count_links=False))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk and pack documents into training windows that each match the filtered corpus's source distribution."""
    return pack_documents(docs, packing_tokenizer(spark), WINDOW_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_poor),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_duplicates),
    ("packing", pack_windows),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is checkpointed as Parquet on shared storage, so losing an executor recomputes at most
    part of one stage. A stage's intermediate tables are deleted as soon as it finishes.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result_path = new_staging_path(spark)
        with staging_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), result_path)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus into training windows."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run_pipeline(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
