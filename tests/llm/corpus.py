"""Small test corpora. All texts, languages and toxic terms are synthetic."""

import random
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentframe.sources.tables import create_small_table

SYLLABLES = {
    "aa": ["ta", "ko", "mi", "ru", "ne", "sa", "ho", "ki"],
    "bb": ["sch", "ön", "ber", "lich", "ung", "zü", "ein", "dor"],
    "cc": ["жа", "ло", "ви", "ст", "ну", "ре", "ка", "мы"],
}

# Null, empty, blank, tied, duplicate and very long texts, and a null in every column.
EDGE_CASE_ROWS = [
    (9001, None, "aa", "web"),
    (9002, "", None, "web"),
    (9003, " \t\n ", "aa", None),
    (9004, "Tako  mi\tRU", "aa", "web"),
    (9005, "Tako mi RU", "aa", "books"),
    (9006, "ne sa ho ki ta ko mi", "aa", "web"),
    (9006, "ne sa ho ki ta ko mi", "aa", "web"),
    (9007, "12 + 34 = 46", "bb", "web"),
    (9008, "\N{HOUSE BUILDING}\u00a0É «İ» <|endoftext|> \0", None, None),
    (9009, " ".join(f"ta{i % 9000}ko" for i in range(60_000)), "aa", "books"),
    (9010, "z" * 50_000, "aa", "web"),
    (-(2**63), "ruko tami", "aa", "web"),
    (None, "Tako mi RU", None, None),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row key bucket score label kept digest size node shard slot queue before ids text_hash _salt _key0 a.b"


class SyntheticTextGenerator:
    """Generates text in a synthetic language where every third word is determined by the previous one."""

    def __init__(self, lang: str = "aa", seed: int = 0):
        vocab_rng = random.Random(lang)
        self.random = random.Random(seed)
        candidates = (
            "".join(vocab_rng.choices(SYLLABLES[lang], k=vocab_rng.randint(1, 4)))
            for _ in range(1500)
        )
        self.words = list(dict.fromkeys(candidates))
        self._weights = list(
            accumulate(1 / rank for rank in range(3, len(self.words) + 3))
        )
        self._follower = {word: vocab_rng.choice(self.words) for word in self.words}

    def text(self, num_words: int) -> str:
        words = self.random.choices(self.words, cum_weights=self._weights, k=num_words)
        for position in range(1, num_words, 3):
            words[position] = self._follower[words[position - 1]]
        return " ".join(words)

    def edited(self, text: str, replacements: Sequence[str]) -> str:
        """Return `text` with one randomly chosen word replaced by each of `replacements`."""
        words = text.split()
        for position, word in zip(
            self.random.sample(range(len(words)), len(replacements)),
            replacements,
            strict=True,
        ):
            words[position] = word
        return " ".join(words)


def create_documents_df(
    spark: SparkSession, rows: Sequence[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a (doc_id, text, lang, source) DataFrame, padding short rows with nulls and adding conflicting columns."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    df = create_small_table(
        spark, padded_rows, "doc_id long, text string, lang string, source string"
    )
    return df.select(
        "*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS.split()]
    ).coalesce(num_partitions)


def labels(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_small_table(spark, rows, "doc_id long, quality int, toxic int")


def sorted_rows(rows: Sequence[Sequence]) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def get_sorted_ids(rows: Sequence[Sequence]) -> list[tuple]:
    return sorted_rows([row[:1] for row in rows])
