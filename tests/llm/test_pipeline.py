"""Tests for the corpus pipeline with injected bad records. Toxic and low-quality texts are synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from rentframe.sources.tables import read_table, write_table
from rentframe.sources.workspace import new_staging_path, staging_scope
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SyntheticTextGenerator,
    create_documents_df,
    labels,
)
from tests.support import collect_sorted_rows, values

TOXIC = set(range(0, 900, 9))
JUNK = set(range(1, 900, 9))
COPIES, NEAR_COPIES = {1002, 1003}, {2004, 2005}


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    generator = SyntheticTextGenerator()
    data_dir = tmp_path_factory.mktemp("planted")
    texts = {doc_id: generator.text(120) for doc_id in range(900)}
    texts |= {doc_id: generator.edited(texts[doc_id], ["grubnik"]) for doc_id in TOXIC}
    texts |= {doc_id: texts[doc_id].upper().replace(" ", "!! ") for doc_id in JUNK}
    texts |= {doc_id: texts[doc_id - 1000].replace(" ", "\n ") for doc_id in COPIES}
    texts |= {
        doc_id: generator.edited(texts[doc_id - 2000], ["tatata"])
        for doc_id in NEAR_COPIES
    }
    rows = [
        (doc_id, text, "aa", f"source{doc_id % 4}") for doc_id, text in texts.items()
    ]
    label_rows = [
        (doc_id, int(doc_id not in JUNK), int(doc_id in TOXIC))
        for doc_id in [*range(500), 9009]
    ]
    create_documents_df(spark, rows + EDGE_CASE_ROWS).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels(spark, label_rows).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_leaves_others_unchanged(
    spark, planted, tmp_path
):
    docs_df = read_table(spark, planted, "documents")
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    expected_drops = [TOXIC, JUNK, COPIES | {9002, 9005, None}, NEAR_COPIES | {9003}]
    for (name, stage), dropped_ids in zip(filter_stages, expected_drops, strict=True):
        filtered_df = write_table(stage(spark, docs_df, planted), f"{tmp_path}/{name}")
        assert filtered_df.dtypes == docs_df.dtypes and set(
            collect_sorted_rows(filtered_df)
        ) <= set(collect_sorted_rows(docs_df))
        assert (
            set(values(docs_df, "doc_id")) - set(values(filtered_df, "doc_id"))
            == dropped_ids
        )
        docs_df = filtered_df
    remaining_ids = sorted(values(docs_df, "doc_id"))
    assert len(remaining_ids) == len(set(remaining_ids))
    assert (
        sorted(values(pack(spark, docs_df, planted).where("start = 0"), "doc_id"))
        == remaining_ids
    )


def test_handles_empty_corpus_and_retains_only_stage_outputs(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    labels(spark, []).write.parquet(f"{tmp_path}/labels.parquet")
    with staging_scope(spark):
        assert (
            collect_sorted_rows(corpus_pipeline.run_pipeline(spark, str(tmp_path)))
            == []
        )
        staging_dir = Path(urlparse(new_staging_path(spark)).path).parent
        assert len(list(staging_dir.iterdir())) == len(corpus_pipeline.STAGES)
