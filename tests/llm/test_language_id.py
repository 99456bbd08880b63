"""Tests for language identification, evaluated on held-out accuracy."""

from pyspark.sql import functions as F

from rentframe.llm.language_id import SubwordSettings, identify_languages
from rentframe.llm.queries import document_languages
from rentframe.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    SyntheticTextGenerator,
    create_documents_df,
    get_sorted_ids,
)
from tests.support import collect_sorted_rows


def test_identifies_held_out_texts_and_rejects_unknown_languages(spark):
    generators = {lang: SyntheticTextGenerator(lang) for lang in SYLLABLES}
    expected = {doc_id: list(generators)[doc_id % 3] for doc_id in range(900)}
    # Held-out rows are deliberately mislabelled to detect leakage into training.
    rows = [
        (i, generators[lang].text(3 + i % 40), lang if i < 600 else "wrong")
        for i, lang in expected.items()
    ]
    rows += [*EDGE_CASE_ROWS, (9999, "καλημέρα κόσμε", None)]
    for settings in (SubwordSettings(), SubwordSettings(dimensions=2)):
        actual = identify_languages(
            create_documents_df(spark, rows), F.col("doc_id") >= 600, settings=settings
        ).collect()
        by_id = {row.doc_id: row for row in actual}
        assert get_sorted_ids(actual) == get_sorted_ids(rows) and all(
            0 <= row.score <= 1 for row in actual
        )
        assert {doc_id: by_id[doc_id].lang_pred for doc_id in expected} == expected
        assert sum(by_id[doc_id].accepted for doc_id in expected) >= 0.98 * len(
            expected
        )
        assert by_id[9999].lang_pred in SYLLABLES and not by_id[9999].accepted
        undetermined = {
            (row.doc_id, row.score, row.accepted)
            for row in actual
            if row.lang_pred == "und"
        }
        assert undetermined == {
            (doc_id, 0.0, False) for doc_id in (9001, 9002, 9003, 9007)
        }


def test_handles_zero_or_one_training_language(spark):
    def get_distinct_predictions(rows):
        return collect_sorted_rows(
            identify_languages(create_documents_df(spark, rows))
            .select("lang_pred", "score")
            .distinct()
        )

    assert get_distinct_predictions(
        [(doc_id, "tako", "aa") for doc_id in range(20)]
    ) == [("aa", 1.0)]
    assert get_distinct_predictions([(1, "tako", None)]) == [("und", 0.0)]
    assert get_distinct_predictions([]) == []


def test_held_out_accuracy_on_sample_data(spark, data):
    held_out_df = (
        document_languages(spark, data)
        .where("held_out")
        .join(read_table(spark, data, "documents"), "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang_pred = lang))").first()[0] >= 0.99
