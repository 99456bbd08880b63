"""Streaming per-zone aggregates over the ad event feed."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rentframe.functions.numbers import is_positive
from rentframe.plans.feed import (
    ASKING_PRICE,
    EVENT_ORDER,
    is_offer,
    filter_valid_events,
)
from rentframe.plans.rental import ZONE
from rentframe.sources.batch_table import running_totals
from rentframe.sources.workspace import cached
from rentframe.streaming.job import (
    StreamJob,
    append_batch,
    deduplicate_stream,
    preaggregate_latest_per_key,
)

# Log prices are summed as decimals. Decimal sums are exact, so they don't depend on micro-batch
# boundaries, and retracting a price leaves no rounding error.
_SUM_DECIMAL_TYPE = "decimal(36, 14)"

_ZONE_MEASURES = {"n_active": "bigint", "n_priced": "bigint", "logs": _SUM_DECIMAL_TYPE}

# An ad's state holds its zone and price as JSON, or this sentinel once the ad is withdrawn.
_NO_OFFER = ""

# Each state key in a micro-batch costs one Python call, so ads are bucketed. A prime modulus distributes ids of any
# stride evenly. This value must not change when resuming from a checkpoint.
_STATE_BUCKETS = 32_749

# Sentinel for null ids. A null would make pandas cast the column to float and lose precision.
_MIN_ID = -(2**63)


class WeeklyPrices(StreamJob):
    """Maintains the count and mean log rent of priced offers per zone and week (starting on Monday).

    Events are deduplicated by id. Those received more than `late_after_days` after their event time go to the `late`
    table instead. Lateness uses the event's own timestamps, not a watermark, so it is independent of batch boundaries.
    """

    def __init__(self, arrivals: DataFrame, folder: str, late_after_days: int = 7):
        super().__init__(arrivals, folder)
        self._is_late = f"received_ts > event_ts + INTERVAL {late_after_days} DAYS"
        keys = {"zone_name": "string", "week_start": "date"}
        self._weeks = running_totals(
            self.spark,
            f"{folder}/weeks",
            keys,
            {"n_events": "bigint", "logs": _SUM_DECIMAL_TYPE},
        )

    def writer(self) -> DataStreamWriter:
        offers = self.arrivals.where(is_offer() & is_positive(ASKING_PRICE)).dropna(
            subset=["event_ts", ZONE]
        )
        return deduplicate_stream(offers, "event_id").writeStream.foreachBatch(
            self._count
        )

    def result(self) -> DataFrame:
        return (
            self._weeks.read()
            .withColumn("mean_log_price", _mean_log_price("n_events"))
            .drop("logs")
        )

    def _count(self, events: DataFrame, batch_id: int) -> None:
        with cached(events):
            append_batch(
                events.where(self._is_late).hint("rebalance"),
                f"{self.folder}/late",
                batch_id,
            )
            on_time_events = events.where(f"NOT ({self._is_late})").select(
                F.col(ZONE).alias("zone_name"),
                F.trunc(F.col("event_ts").cast("date"), "week").alias("week_start"),
                F.lit(1).alias("n_events"),
                _log_price().alias("logs"),
            )
            self._weeks.write(batch_id, on_time_events)


class ActiveAds(StreamJob):
    """Maintains the active ad count and the mean log rent of priced ads per zone, including the null zone.

    Each ad's latest event is kept in keyed state, bucketed by id. A micro-batch retracts the previous contributions
    of changed ads from the totals and adds their new ones. Buckets without new events are not read.
    """

    def __init__(self, arrivals: DataFrame, folder: str):
        super().__init__(arrivals, folder)
        self._zones = running_totals(
            self.spark, f"{folder}/zones", {"zone_name": "string"}, _ZONE_MEASURES
        )

    def writer(self) -> DataStreamWriter:
        def update_state(
            _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            latest = (
                {event[0]: event for event in zip(*state.get, strict=True)}
                if state.exists
                else {}
            )
            old_offers = {}
            for batch in batches:
                for event in zip(
                    *(batch[name].tolist() for name in columns), strict=True
                ):
                    if (current := latest.get(event[0])) is None or event > current:
                        old_offers.setdefault(
                            event[0], current[-1] if current else _NO_OFFER
                        )
                        latest[event[0]] = event
            if old_offers:
                state.update(tuple(map(list, zip(*latest.values(), strict=True))))
            if changed := [
                (old, latest[ad_id][-1])
                for ad_id, old in old_offers.items()
                if old != latest[ad_id][-1]
            ]:
                yield pd.DataFrame(changed, columns=["before", "after"])

        offer_json = F.to_json(F.struct(F.col(ZONE).alias("zone_name"), ASKING_PRICE))
        events = filter_valid_events(self.arrivals).select(
            "ad_id",
            F.expr(
                "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', event_ts) AS event_ts"
            ),
            F.coalesce("event_id", F.lit(_MIN_ID)).alias("event_id"),
            F.when(is_offer(), offer_json).otherwise(_NO_OFFER).alias("offer"),
        )
        columns = events.columns
        state_schema = ", ".join(
            f"{name} array<{dtype}>" for name, dtype in events.dtypes
        )
        # Null ids get their own bucket, so the sentinel cannot collide with a real id.
        keys = {
            "bucket": F.pmod("ad_id", F.lit(_STATE_BUCKETS)),
            "ad_id": F.coalesce("ad_id", F.lit(_MIN_ID)),
        }
        buckets = (
            preaggregate_latest_per_key(events, "ad_id", EVENT_ORDER)
            .withColumns(keys)
            .groupBy("bucket")
        )
        changes = buckets.applyInPandasWithState(
            update_state,
            "before string, after string",
            state_schema,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        return changes.writeStream.foreachBatch(self._update)

    def result(self) -> DataFrame:
        zones = self._zones.read().where("n_active > 0")
        return zones.withColumn("mean_log_price", _mean_log_price("n_priced")).drop(
            "logs"
        )

    def _update(self, changes: DataFrame, batch_id: int) -> None:
        if batch_id < self._zones.next_batch:
            # The totals already include this replayed batch, but it must be fully consumed for its state to commit.
            changes.write.format("noop").mode("overwrite").save()
            return
        signed_offers = changes.selectExpr(
            "stack(2, -1, before, 1, after) AS (sign, offer)"
        )
        offer = F.from_json("offer", f"zone_name string, {ASKING_PRICE} double")
        deltas = (
            signed_offers.where(F.col("offer") != _NO_OFFER)
            .select("sign", F.inline(F.array(offer)))
            .select(
                "zone_name",
                F.col("sign").alias("n_active"),
                F.when(is_positive(ASKING_PRICE), F.col("sign"))
                .otherwise(0)
                .alias("n_priced"),
                (_log_price() * F.col("sign")).alias("logs"),
            )
        )
        self._zones.write(batch_id, deltas)


def _log_price() -> Column:
    return (
        F.when(is_positive(ASKING_PRICE), F.log1p(ASKING_PRICE))
        .otherwise(0)
        .cast("decimal(18, 14)")
    )


def _mean_log_price(count_col: str) -> Column:
    return F.try_divide(F.col("logs").cast("double"), count_col)
