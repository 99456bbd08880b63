"""Streaming ingestion of raw ads and export lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rentframe.functions.text import parse_date
from rentframe.operators import cleaning
from rentframe.operators.cleaning import CleaningSettings
from rentframe.operators.repeats import fingerprint
from rentframe.operators.validity import RuleValidator
from rentframe.plans.cleaning import FINGERPRINT
from rentframe.plans.rental import CLEANING, LISTING_DATE
from rentframe.sources.batch_table import running_totals
from rentframe.sources.csv_lines import (
    accepted_rows,
    line_counts,
    parse_lines,
    rejected_lines,
)
from rentframe.sources.schemas import EXPORT
from rentframe.sources.workspace import cached
from rentframe.streaming.job import (
    AppendJob,
    StreamJob,
    append_batch,
    deduplicate_stream,
)

_AUDIT_COUNTS = {
    "n_negative": cleaning.NULL_NEGATIVES,
    "n_zero_surface": cleaning.NULL_ZERO_SURFACE,
    "n_zero_rooms": cleaning.NULL_ZERO_ROOMS,
    "n_room_conflict": cleaning.ROOM_CONSISTENCY,
    "n_surface_conflict": cleaning.SURFACE_CONSISTENCY,
}


def clean_arriving_ads(
    arrivals: DataFrame, folder: str, settings: CleaningSettings = CLEANING
) -> AppendJob:
    """Build a job that cleans each distinct raw ad and appends it to the clean table once, without an id."""
    ads = arrivals.select(
        *EXPORT.names, fingerprint(arrivals, EXPORT.names).alias(FINGERPRINT)
    )
    # Clean rows are far narrower than raw ones, so cleaning comes before the shuffle.
    return AppendJob(
        deduplicate_stream(cleaning.clean(ads, settings), FINGERPRINT).drop(
            FINGERPRINT
        ),
        folder,
    )


class QualityMonitor(StreamJob):
    """Maintains the row count and the violation count of each validity rule per listing month.

    Duplicates are counted too. Ads without a parseable date are grouped under a null month.
    """

    def __init__(
        self, arrivals: DataFrame, folder: str, settings: CleaningSettings = CLEANING
    ):
        super().__init__(arrivals, folder)
        self._rules = settings.validity_rules()
        measures = dict.fromkeys(["n_rows", *_AUDIT_COUNTS], "bigint")
        self._counts = running_totals(
            self.spark, f"{folder}/counts", {"listing_month": "date"}, measures
        )

    def writer(self) -> DataStreamWriter:
        validator = RuleValidator(self.arrivals, self._rules)
        violation_flags = validator.rows.select(
            F.trunc(parse_date(F.col(LISTING_DATE)), "month").alias("listing_month"),
            F.lit(1).alias("n_rows"),
            *[
                F.when(validator.breaks(rule), 1).otherwise(0).alias(name)
                for name, rule in _AUDIT_COUNTS.items()
            ],
        )
        return violation_flags.writeStream.foreachBatch(
            lambda df, batch_id: self._counts.write(batch_id, df)
        )

    def result(self) -> DataFrame:
        return self._counts.read()


class ExportIngestJob(StreamJob):
    """Writes parsed export lines to `raw` and rejected lines to `quarantine`, and tracks line counts per file."""

    def __init__(self, arrivals: DataFrame, folder: str):
        super().__init__(arrivals, folder)
        measures = dict.fromkeys(
            ["n_lines", "n_skipped", "n_rejected", "n_accepted"], "bigint"
        )
        self._ledger = running_totals(
            self.spark, f"{folder}/ledger", {"file_name": "string"}, measures
        )

    def writer(self) -> DataStreamWriter:
        return parse_lines(self.arrivals, EXPORT).writeStream.foreachBatch(self._route)

    def result(self) -> DataFrame:
        return self._ledger.read()

    def _route(self, lines: DataFrame, batch_id: int) -> None:
        with cached(lines):
            append_batch(accepted_rows(lines), f"{self.folder}/raw", batch_id)
            append_batch(
                rejected_lines(lines).hint("rebalance"),
                f"{self.folder}/quarantine",
                batch_id,
            )
            self._ledger.write(batch_id, line_counts(lines, ["file_name"]))
