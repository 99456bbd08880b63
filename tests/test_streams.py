"""Test streaming and incremental batch jobs across batch boundaries, out-of-order data and restarts."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rentframe.plans.feed import CurrentAds, write_monthly_listings
from rentframe.plans.linear_pricing import LinearPriceModel
from rentframe.queries.inputs import store_preprocessing, materialize_clean_table
from rentframe.sources.batch_table import BatchTable, running_totals
from rentframe.sources.schemas import AD_EVENTS, STREAMED_TABLES
from rentframe.sources.tables import (
    read_table,
    create_small_table,
    stream_table,
    table_path,
)
from rentframe.streaming import scoring
from rentframe.streaming.feed import ActiveAds, WeeklyPrices
from rentframe.streaming.intake import QualityMonitor, clean_arriving_ads
from tests.support import (
    assert_matches_reference_sql,
    database,
    get_physical_plan,
    create_df_from_records,
    collect_sorted_rows,
    measure_rows_read_per_task,
    values,
)

NUM_MICRO_BATCHES = 3


class LandingZone:
    """A landing directory that receives a table in chunks, one per micro-batch."""

    def __init__(self, spark, data_dir: str, name: str, parent: Path):
        self._rows = pq.read_table(table_path(data_dir, name))
        self._folder = parent / "landing"
        self._folder.mkdir()
        self.stream = stream_table(
            spark, str(self._folder), STREAMED_TABLES[name], batch_bytes=1
        )

    def deliver(self, *chunk_ids: int) -> None:
        for chunk_id in chunk_ids:
            chunk = self._rows.take(
                list(range(chunk_id, len(self._rows), NUM_MICRO_BATCHES))
            )
            pq.write_table(chunk, self._folder / f"{chunk_id}.parquet")


def run_with_restart(landing_zone, start_job, job_dir: Path):
    """Process one chunk, delete its checkpoint commit to force a replay, then restart with the remaining chunks."""
    landing_zone.deliver(2)
    start_job(landing_zone.stream, str(job_dir)).drain()
    for commit_file in (job_dir / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    landing_zone.deliver(0, 1)
    return start_job(landing_zone.stream, str(job_dir)).drain()


@pytest.mark.parametrize(
    ("table", "start_job", "name"),
    [
        ("listings", clean_arriving_ads, "stream_clean_listings"),
        ("listings", QualityMonitor, "stream_clean_audit"),
        ("ad_events", ActiveAds, "stream_active_ads_by_zone"),
    ],
)
def test_batch_replay_is_idempotent(
    spark, awkward_data, tmp_path, table, start_job, name
):
    result_df = run_with_restart(
        LandingZone(spark, awkward_data, table, tmp_path), start_job, tmp_path / "job"
    )
    assert_matches_reference_sql(result_df, awkward_data, name)


def test_quarantines_late_events_and_counts_on_time_events_exactly_once(
    spark, awkward_data, tmp_path
):
    weekly_df = run_with_restart(
        LandingZone(spark, awkward_data, "ad_events", tmp_path),
        WeeklyPrices,
        tmp_path / "job",
    )
    assert_matches_reference_sql(weekly_df, awkward_data, "stream_weekly_prices")
    late_ids = database(awkward_data).sql(
        """SELECT DISTINCT event_id FROM ad_events
           WHERE event_type IN ('publish', 'edit') AND precio_pesos > 0 AND NOT isnan(precio_pesos)
             AND ite_add_state_name IS NOT NULL AND received_ts > event_ts + INTERVAL 7 DAY"""
    )
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/job/late").select("event_id")
        )
        == sorted(late_ids.fetchall())
        != []
    )


def test_streaming_features_match_batch_features(spark, awkward_data, tmp_path):
    preprocessing_params = store_preprocessing(spark, awkward_data)
    features_df = run_with_restart(
        LandingZone(spark, awkward_data, "holdout_listings", tmp_path),
        lambda stream_df, job_dir: scoring.build_preprocessing_job(
            stream_df, job_dir, preprocessing_params
        ),
        tmp_path / "job",
    )
    assert_matches_reference_sql(features_df, awkward_data, "apply_preprocessing")


def test_emits_price_alerts_exactly_once(spark, awkward_data, tmp_path):
    scoring.write_price_fences(
        read_table(spark, awkward_data, "listings"), 2021, f"{tmp_path}/fences"
    )
    alerts_df = run_with_restart(
        LandingZone(spark, awkward_data, "listings", tmp_path),
        lambda stream_df, job_dir: scoring.build_price_alert_job(
            stream_df, job_dir, f"{tmp_path}/fences", 2022
        ),
        tmp_path / "job",
    )
    assert_matches_reference_sql(alerts_df, awkward_data, "stream_price_alerts")
    assert alerts_df.count() > 0


def test_emits_price_predictions_exactly_once(spark, awkward_data, tmp_path):
    model = LinearPriceModel.fit(materialize_clean_table(spark, awkward_data))
    model.save(spark, f"{tmp_path}/model")
    predictions_df = run_with_restart(
        LandingZone(spark, awkward_data, "holdout_listings", tmp_path),
        lambda stream_df, job_dir: scoring.build_scoring_job(
            stream_df, job_dir, f"{tmp_path}/model"
        ),
        tmp_path / "job",
    )
    assert collect_sorted_rows(predictions_df) == collect_sorted_rows(
        model.predict(read_table(spark, awkward_data, "holdout_listings"))
    )


@pytest.mark.parametrize("totals_are_written", [False, True])
def test_active_ads_recovers_from_mid_batch_write_failure(
    spark, awkward_data, tmp_path, monkeypatch, totals_are_written
):
    landing_zone = LandingZone(spark, awkward_data, "ad_events", tmp_path)
    original_write = BatchTable.write

    def fail_in_second_batch(self, batch_id, df):
        (
            original_write(self, batch_id, df)
            if batch_id != 1 or totals_are_written
            else df.collect()
        )
        if batch_id == 1:
            raise OSError("made-up storage failure")

    landing_zone.deliver(0, 1, 2)
    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="storage failure"
    ):
        patcher.setattr(BatchTable, "write", fail_in_second_batch)
        ActiveAds(landing_zone.stream, f"{tmp_path}/job").drain()
    assert_matches_reference_sql(
        ActiveAds(landing_zone.stream, f"{tmp_path}/job").drain(),
        awkward_data,
        "stream_active_ads_by_zone",
    )


def create_events_df(spark, *events):
    """Create an ad events DataFrame from (event_id, ad_id, event_type, day of January 2021) tuples."""
    rows = [
        (*event, datetime(2021, 1, day), datetime(2021, 1, day))
        for *event, day in events
    ]
    return create_df_from_records(
        spark,
        AD_EVENTS,
        [dict(zip(AD_EVENTS.names, row, strict=False)) for row in rows],
    )


def create_publish_events(spark, count):
    return create_events_df(
        spark, *((ad_id, ad_id, "publish", 1) for ad_id in range(count))
    )


def test_small_batch_updates_state_only_for_affected_ads(spark, tmp_path):
    def run_batch(events_df):
        events_df.write.parquet(f"{tmp_path}/landing", mode="append")
        job = ActiveAds(
            stream_table(spark, f"{tmp_path}/landing", AD_EVENTS), f"{tmp_path}/job"
        )
        query = job.start()
        query.awaitTermination()
        (state_metrics,) = query.recentProgress[0].stateOperators
        return (
            state_metrics.numRowsTotal,
            state_metrics.numRowsUpdated,
            job.result().first().n_active,
        )

    assert run_batch(create_publish_events(spark, 2_000)) == (2_000, 2_000, 2_000)
    assert run_batch(create_events_df(spark, (5_000, 7, "withdraw", 2))) == (
        2_000,
        1,
        1_999,
    )


def test_resume_ingests_late_events_and_ties_at_high_water_mark(spark, tmp_path):
    initial_df = create_events_df(spark, (1, 1, "publish", 1), (2, 2, "publish", 10))
    late_df = create_events_df(spark, (3, 1, "withdraw", 9))
    tied_df = create_events_df(spark, (4, 3, "publish", 10))
    for events_df, active_ids in (
        (initial_df, [1, 2]),
        (initial_df.union(late_df), [2]),
        (initial_df.union(late_df).union(tied_df), [2, 3]),
    ):
        CurrentAds(spark, str(tmp_path)).catch_up(events_df)
        assert (
            sorted(values(CurrentAds(spark, str(tmp_path)).read(), "ad_id"))
            == active_ids
        )
    paths_before_replay = set(tmp_path.rglob("*"))
    CurrentAds(spark, str(tmp_path)).catch_up(events_df)
    assert set(tmp_path.rglob("*")) == paths_before_replay


def test_small_upserts_neither_rewrite_nor_shuffle_a_large_table(spark, tmp_path):
    current_ads = CurrentAds(spark, str(tmp_path))
    current_ads.merge(create_publish_events(spark, 50_000))

    def merge_withdrawals_individually():
        for ad_id in range(20):
            current_ads.merge(
                create_events_df(spark, (10**6 + ad_id, ad_id, "withdraw", 2))
            )

    assert (
        sum(measure_rows_read_per_task(spark, merge_withdrawals_individually)) < 1_000
    )
    assert (tmp_path / "changes_0").exists() and not (tmp_path / "changes_1").exists()
    stored_df = CurrentAds(spark, str(tmp_path)).read()
    assert sorted(values(stored_df, "ad_id")) == list(range(20, 50_000))
    assert (
        "LeftAnti" in get_physical_plan(stored_df)
        and len({Path(file_path).parent for file_path in stored_df.inputFiles()}) < 9
    )


def test_current_ads_resumes_from_stored_progress(spark, awkward_data, tmp_path):
    events_df = read_table(spark, awkward_data, "ad_events")
    for received_df in (
        events_df.where("received_ts < TIMESTAMP_NTZ '2021-05-01'"),
        events_df,
        events_df,
    ):
        CurrentAds(spark, str(tmp_path)).catch_up(received_df, batches=2)
    assert_matches_reference_sql(
        CurrentAds(spark, str(tmp_path)).read(), awkward_data, "upsert_current_ads"
    )


def test_batch_table_compacts_and_ignores_replays_and_uncommitted_writes(
    spark, tmp_path
):
    def open_table():
        return BatchTable(
            spark, str(tmp_path), spark.range(0).schema, lambda df: df, max_parts=2
        )

    for batch_id in (0, 1, 1, 2, 0, 3):
        open_table().write(batch_id, spark.range(batch_id, batch_id + 1))
    (tmp_path / "changes_3" / "_SUCCESS").unlink()
    assert (tmp_path / "snapshot_2").exists() and sorted(
        values(open_table().read(), "id")
    ) == [0, 1, 2]
    open_table().write(3, spark.range(3, 4))
    assert sorted(values(open_table().read(), "id")) == [0, 1, 2, 3]


def test_running_totals_preserve_null_keys(spark, tmp_path):
    totals = running_totals(spark, str(tmp_path), {"key": "string"}, {"n": "bigint"})
    for batch_id in range(2):
        totals.write(
            batch_id,
            create_small_table(spark, [("a", 1), (None, 2)], "key string, n int"),
        )
    assert collect_sorted_rows(totals.read()) == [("a", 2), (None, 4)]


def test_rebuilding_a_month_preserves_other_partitions(spark, awkward_data, tmp_path):
    table_names = "ad_events", "grid_cells", "price_index"
    events_df, cells_df, price_index_df = (
        read_table(spark, awkward_data, name) for name in table_names
    )
    is_march = F.col("listing_month") == date(2021, 3, 1)
    output_path = f"{tmp_path}/table"
    initial_df = write_monthly_listings(
        events_df, cells_df, price_index_df, output_path
    )
    other_month_rows = collect_sorted_rows(initial_df.where(~is_march))
    march_count = initial_df.where(is_march).count()
    rebuilt_df = write_monthly_listings(
        events_df.withColumn("ambientes", F.lit(9)),
        cells_df,
        price_index_df,
        output_path,
        [date(2021, 3, 15)],
    )
    assert collect_sorted_rows(rebuilt_df.where(~is_march)) == other_month_rows
    assert values(rebuilt_df.where(is_march), "ambientes") == [9] * march_count
    without_march_df = write_monthly_listings(
        events_df.where("month(event_ts) != 3"),
        cells_df,
        price_index_df,
        output_path,
        [date(2021, 3, 1)],
    )
    assert collect_sorted_rows(without_march_df) == other_month_rows


def test_ads_sharing_a_state_key_are_updated_independently(spark, tmp_path):
    def run_batch(*events):
        colliding_events = [
            (event_id, 2**60 + 32_749 * ad_id, *rest)
            for event_id, ad_id, *rest in events
        ]
        create_events_df(spark, *colliding_events).write.parquet(
            f"{tmp_path}/landing", mode="append"
        )
        job = ActiveAds(
            stream_table(spark, f"{tmp_path}/landing", AD_EVENTS), f"{tmp_path}/job"
        )
        query = job.start()
        query.awaitTermination()
        return (
            query.recentProgress[0].stateOperators[0].numRowsTotal,
            job.result().first().n_active,
        )

    assert run_batch(
        *((ad_id, ad_id, "publish", 5) for ad_id in range(50)), (50, 3, "withdraw", 9)
    ) == (1, 49)
    stale_events = [
        (51, 3, "edit", 8),
        (52, 4, "withdraw", 4),
        (None, 5, "withdraw", 5),
    ]
    assert run_batch(
        *stale_events,
        (53, 6, "withdraw", 5),
        (54, 7, "withdraw", 6),
        (55, 99, "publish", 1),
    ) == (1, 48)
