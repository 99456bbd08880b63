"""Apply an operator's keep/drop verdicts to the original document rows.

The join keys are `doc_id` and `text_hash`, so rows with null or duplicate ids are distinguished by their text. The
lookup holds only the keys of dropped rows; as long as it is small enough to broadcast, the documents are not shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentframe.llm.batches import doc_id, text_hash
from rentframe.operators.joins import Lookup

_JOIN_KEYS = ["doc_id", "text_hash"]


def remove_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rows of `docs` whose join keys appear in `rejected`."""
    rejected_keys = Lookup(
        rejected.select(_JOIN_KEYS).distinct(), _JOIN_KEYS, match_nulls=True
    )
    return rejected_keys.join(_with_join_keys(docs), "left_anti").select("row.*")


def keep_representatives(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the rows marked `kept`. If rows with the same id and text have mixed `verdicts`, keep an arbitrary one."""
    outcomes = verdicts.groupBy(_JOIN_KEYS).agg(
        F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay")
    )
    rejected_keys = Lookup(
        outcomes.where("NOT all_stay").drop("all_stay"), _JOIN_KEYS, match_nulls=True
    )
    result = rejected_keys.join(_with_join_keys(docs), "left_anti")
    duplicate_keys = rejected_keys.where("one_stays")
    if duplicate_keys.table.count():
        result = result.unionByName(
            duplicate_keys.join(_with_join_keys(docs), "left_semi").dropDuplicates(
                _JOIN_KEYS
            )
        )
    return result.select("row.*")


def _with_join_keys(docs: DataFrame) -> DataFrame:
    """Add the join keys, nesting the original row in a struct to avoid column name collisions."""
    return docs.select(doc_id(), text_hash(), F.struct("*").alias("row"))
