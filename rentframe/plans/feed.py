"""Tables built from an ad site's feed of publish, edit and withdraw events.

Events can be duplicated or arrive late. An ad's latest event by `event_ts`, then by `event_id`, always takes
precedence, so results don't depend on duplicates or arrival order.
"""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentframe.functions.numbers import is_positive
from rentframe.operators.grid import CELL_ID_COLUMN, snap_to_cells
from rentframe.operators.joins import Lookup, join_as_of
from rentframe.operators.peers import with_nearest_peers
from rentframe.operators.proximity import POINT
from rentframe.operators.repeats import latest_per_key
from rentframe.operators.selection import nan_to_null
from rentframe.plans.rental import CITY, NEIGHBORHOOD, PRICE, ROOMS, SURFACE, ZONE
from rentframe.sources.batch_table import BatchTable
from rentframe.sources.schemas import AD_EVENTS
from rentframe.sources.tables import create_small_table, write_table
from rentframe.sources.workspace import staged

OFFER_EVENTS = ("publish", "edit")
WITHDRAWAL = "withdraw"
ASKING_PRICE = "precio_pesos"
EVENT_ORDER = ("event_ts", "event_id")

_EXACT_POINT = ("exact_longitude", "exact_latitude")
_AD_COLUMNS = (
    "ad_id",
    "event_id",
    "event_ts",
    ZONE,
    CITY,
    NEIGHBORHOOD,
    SURFACE,
    ROOMS,
    ASKING_PRICE,
)
_DAY_DIGEST_SCHEMA = "day date, digest decimal(38, 0)"


def is_offer() -> Column:
    """Return a predicate matching publish and edit events, which contain the full ad."""
    return F.col("event_type").isin(*OFFER_EVENTS)


def anonymised_locations(events: DataFrame, cells: DataFrame) -> DataFrame:
    """Return one row per publish or edit event, replacing its exact location with its grid cell's ID and centre."""
    return snap_to_cells(
        events.where(is_offer()).select("event_id", "ad_id", *_EXACT_POINT),
        cells,
        _EXACT_POINT,
    )


def monthly_listings(
    events: DataFrame, cells: DataFrame, price_index: DataFrame
) -> DataFrame:
    """Return the latest publish or edit per ad and month, snapped to the grid and priced in constant pesos.

    Months missing from the price index are forward-filled.
    """
    offers = nan_to_null(events).where(is_offer() & F.isnotnull("event_ts"))
    offers = offers.withColumn("listing_month", _listing_month())
    keys = ["ad_id", "listing_month"]
    attribute_columns = [ZONE, SURFACE, ROOMS]
    projected_offers = offers.select(
        *keys, *EVENT_ORDER, *attribute_columns, *_EXACT_POINT, ASKING_PRICE
    )
    snapped_offers = snap_to_cells(
        latest_per_key(projected_offers, keys, EVENT_ORDER), cells, _EXACT_POINT
    )
    return _with_constant_price(snapped_offers, offers, price_index).select(
        *keys, "event_id", CELL_ID_COLUMN, *attribute_columns, PRICE
    )


def write_monthly_listings(
    events: DataFrame,
    cells: DataFrame,
    price_index: DataFrame,
    table_path: str,
    months: Sequence[date] = (),
) -> DataFrame:
    """Rebuild the stored `monthly_listings` for `months` (default: all months in `events`) and return the table.

    Only the partitions of the rebuilt months are overwritten.
    """
    month_starts = {month.replace(day=1) for month in months}
    if month_starts:
        # The range predicate can be pushed down to the scan, unlike the filter on the derived month.
        in_range = F.col("event_ts").between(
            _timestamp_ntz_literal(min(month_starts)),
            _timestamp_ntz_literal(max(month_starts) + timedelta(days=31)),
        )
        events = events.where(in_range & _listing_month().isin(*month_starts))
    listings = monthly_listings(events, cells, price_index)
    writer = listings.hint("rebalance", "listing_month").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(table_path, mode="overwrite", partitionBy="listing_month")
    if month_starts:
        # Dynamic partition overwrite skips months that no longer have rows, so clear them explicitly.
        written_months = {
            month
            for (month,) in events.where(is_offer())
            .select(_listing_month())
            .distinct()
            .collect()
        }
        for month in month_starts - written_months:
            write_table(
                listings.drop("listing_month").limit(0),
                f"{table_path}/listing_month={month}",
            )
    return (
        events.sparkSession.read.schema(listings.schema)
        .parquet(table_path)
        .select(listings.columns)
    )


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return publish, edit and withdraw events with a non-null `event_ts`."""
    return events.where(
        F.col("event_type").isin(*OFFER_EVENTS, WITHDRAWAL) & F.isnotnull("event_ts")
    )


def deciding_events(events: DataFrame) -> DataFrame:
    """Return the latest valid event for each ad (see `filter_valid_events`)."""
    return latest_per_key(
        nan_to_null(filter_valid_events(events)), ["ad_id"], EVENT_ORDER
    )


def comparable_prices(
    events: DataFrame, price_index: DataFrame, n_comparables: int = 10
) -> DataFrame:
    """Estimate each active ad's rent from the nearest ads with the same room count, using exact locations.

    The estimate is the ad's surface area times the comparables' median rent per square metre, in constant pesos.
    Only ads with a positive surface area, room count and price and a valid location are included. `radius_m` is the
    distance to the farthest comparable.
    """
    projected_events = events.select(
        "ad_id", "event_type", *EVENT_ORDER, SURFACE, ROOMS, *_EXACT_POINT, ASKING_PRICE
    )
    offers = staged(
        deciding_events(projected_events)
        .where(is_offer())
        .withColumn("listing_month", _listing_month())
    )
    ads = (
        _with_constant_price(offers, offers, price_index)
        .where(is_positive(PRICE) & is_positive(SURFACE) & is_positive(ROOMS))
        .select("ad_id", F.col(PRICE).alias("price"), SURFACE, ROOMS, *_EXACT_POINT)
        .withColumnsRenamed(dict(zip(_EXACT_POINT, POINT, strict=True)))
        .withColumn("per_m2", F.col("price") / F.col(SURFACE))
    )
    median_sql = "(get(rents, int((size(rents) - 1) DIV 2)) + get(rents, int(size(rents) DIV 2))) / 2"
    return (
        with_nearest_peers(ads, "ad_id", ROOMS, n_comparables, carry=["per_m2"])
        .withColumn("rents", F.sort_array("peers.per_m2"))
        .select(
            "ad_id",
            "price",
            F.col("peers.ad_id").alias("comparable_ids"),
            F.array_max("peers.distance_m").alias("radius_m"),
            F.expr(f"{SURFACE} * ({median_sql}) AS estimated_price"),
        )
        .withColumn("price_ratio", F.try_divide("price", "estimated_price"))
    )


class CurrentAds:
    """A stored table of active ads, maintained by merging batches of events.

    It retains each ad's latest event, including withdrawals as tombstones, so a late-arriving older event can neither
    overwrite a newer one nor restore a withdrawn ad. Merges are therefore idempotent.
    """

    def __init__(
        self, spark: SparkSession, folder: str, columns: Sequence[str] = _AD_COLUMNS
    ):
        self._columns = list(
            dict.fromkeys([*columns, "ad_id", *EVENT_ORDER, "event_type"])
        )
        schema = StructType([AD_EVENTS[name] for name in self._columns])
        self._table = BatchTable(spark, folder, schema, deciding_events, keys=["ad_id"])
        self._merged = BatchTable(
            spark,
            f"{folder}/merged_days",
            StructType.fromDDL(_DAY_DIGEST_SCHEMA),
            lambda df: df,
        )

    def merge(self, events: DataFrame) -> None:
        """Apply events as upserts and deletes, without reading the existing ads."""
        self._table.write(self._table.next_batch, events.select(self._columns))

    def catch_up(self, events: DataFrame, batches: int = 4) -> None:
        """Incrementally merge new events in up to `batches` batches of days, ordered by received date.

        Each merged day is recorded with a digest of its event IDs. Any event added to that day, however late or
        early, changes the digest and causes the day to be merged again. `events` may be the full feed or only its
        latest files.
        """
        received_date = F.col("received_ts").cast("date")
        digest = F.sum(F.xxhash64("event_id").cast("decimal(28, 0)")).alias("digest")
        daily_digests = events.groupBy(received_date.alias("day")).agg(digest).collect()
        pending_days = sorted(
            set(daily_digests) - set(self._merged.read().collect()),
            key=lambda row: row.day or date.min,
        )
        for start, stop in pairwise(
            sorted(
                {len(pending_days) * index // batches for index in range(batches + 1)}
            )
        ):
            self.merge(
                events.where(
                    _is_received_on([row.day for row in pending_days[start:stop]])
                )
            )
            self._merged.write(
                self._merged.next_batch,
                create_small_table(
                    events.sparkSession, pending_days[start:stop], _DAY_DIGEST_SCHEMA
                ),
            )

    def read(self) -> DataFrame:
        """Return the active ads."""
        return self._table.read().where(is_offer()).drop("event_type")


def _with_constant_price(
    ads: DataFrame, months_df: DataFrame, price_index: DataFrame
) -> DataFrame:
    """Add the asking price in constant pesos of the latest index month. `months_df` must cover all months in `ads`."""
    valid_index = price_index.where(is_positive("index_value"))
    latest_index_value = valid_index.select(
        F.max_by("index_value", "index_month")
    ).scalar()
    monthly_index = join_as_of(
        months_df.select("listing_month").distinct(),
        valid_index,
        [],
        "listing_month",
        ["index_month"],
    )
    deflators = Lookup(
        monthly_index.withColumn("final_level", latest_index_value), ["listing_month"]
    )
    return deflators.join(ads).withColumn(
        PRICE, F.expr(f"{ASKING_PRICE} * final_level / index_value")
    )


def _is_received_on(days: Sequence[date | None]) -> Column:
    received_ts = F.col("received_ts")
    non_null_days = [day for day in days if day]
    matches_null = received_ts.isNull() & F.lit(None in days)
    if not non_null_days:
        return matches_null
    # The range predicate can be pushed down to the scan, unlike the filter on the derived date.
    in_range = received_ts.between(
        _timestamp_ntz_literal(min(non_null_days)),
        _timestamp_ntz_literal(datetime.combine(max(non_null_days), time.max)),
    )
    date_literals = ", ".join(f"DATE '{day}'" for day in non_null_days)
    return in_range & F.expr(f"date(received_ts) IN ({date_literals})") | matches_null


def _listing_month() -> Column:
    return F.trunc(F.col("event_ts").cast("date"), "month")


def _timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a `timestamp_ntz` literal. A Python datetime would be interpreted in the system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")
