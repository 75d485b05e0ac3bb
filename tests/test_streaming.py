"""Test streaming job state after each micro-batch and after a batch is replayed."""

import pytest
from pyspark.errors import StreamingQueryException

from airlake import schemas
from airlake.sources.raw_zone import files_to_documents
from airlake.sources.tables import Layout
from airlake.streaming.boards import DailyAqi, FeedStatus, FetchHealth, LiveHistoryMatch
from airlake.streaming.refresh import CleanUpsert, RawLanding, WarehouseRefresh
from airlake.streaming.spells import BadAirAlerts, FeedSessions
from airlake.warehouse.store import Warehouse
from tests.builders import (
    HOUR,
    at,
    entry,
    make_dataframe,
    get_metric_values,
    make_raw_file,
    registry,
    rows_of,
)

FINE_GRAINED_LAYOUT = Layout("day", 3)


def feed_batch(job, *readings: tuple) -> None:
    """Process a batch of (observed_at, aqi[, fetched_at]) for one city. `fetched_at` defaults to `observed_at`."""
    rows = (
        {
            "city_slug": "alder",
            "observed_at": at(observed_at),
            "aqi": aqi,
            "fetched_at": at((*fetched_at, observed_at)[0]),
        }
        | {"source_file": f"{observed_at} {fetched_at}", "pos": 0}
        for observed_at, aqi, *fetched_at in readings
    )
    job.absorb(job.prepare(make_dataframe(job.spark, schemas.RAW_READINGS, rows)))


def test_invalid_corrections_revert_fact_to_earlier_reading_then_delete_it(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), FINE_GRAINED_LAYOUT)
    job = WarehouseRefresh(str(tmp_path), registry(spark), warehouse)

    def ingest(fetched_at: str, *entries: dict) -> list[tuple]:
        job.absorb(
            files_to_documents(
                make_dataframe(
                    spark,
                    schemas.RAW_FILES,
                    [make_raw_file("alder", fetched_at, *entries)],
                )
            )
        )
        return rows_of(warehouse.facts.read(), "id_fact", "aqi")

    ((id_fact, aqi),) = ingest(
        "2024-03-02", entry("2024-03-01 14:00", 1), entry("2024-03-01 14:52", 2)
    )
    assert aqi == 2
    assert ingest("2024-03-03", entry("2024-03-01 14:52", 2, co=2e6)) == [(id_fact, 1)]
    assert ingest("2024-03-04", entry("2024-03-01 14:00", 1, co=2e6)) == []
    assert warehouse.quarantine.read().count() == 2


def test_late_readings_split_and_retract_alerts_across_partitions(spark, tmp_path):
    job = BadAirAlerts(spark, str(tmp_path), registry(spark), FINE_GRAINED_LAYOUT)
    alert_exprs = ("day(raised_at)", "day(cleared_at)", "n_bad", "max_aqi")
    feed_batch(job, ("2024-01-01", 4), ("2024-03-02", 3), ("2024-03-05", 5))
    assert rows_of(job.result(), *alert_exprs) == [(1, None, 2, 5)]
    feed_batch(job, ("2024-03-03", 1))
    assert rows_of(job.result(), *alert_exprs) == [(1, 3, 1, 4), (5, None, 1, 5)]
    feed_batch(job, ("2024-01-01", None, "2024-04-01"))
    assert rows_of(job.result(), *alert_exprs) == [(5, None, 1, 5)]


def test_late_fetch_merges_sessions_across_midnight(spark, tmp_path):
    job = FeedSessions(spark, str(tmp_path), FINE_GRAINED_LAYOUT)
    feed_batch(
        job,
        ("2024-03-01 22:00", 1),
        ("2024-03-02 01:00", 1),
        ("2024-03-02 02:30:01", 1),
    )
    assert job.result().count() == 3
    feed_batch(job, ("2024-03-01 23:30", 1), ("2024-03-01 22:00", 1))
    assert rows_of(
        job.result(), "hour(first_fetch)", "hour(last_fetch)", "n_fetches"
    ) == [(2, 2, 1), (22, 1, 3)]


def test_backfill_does_not_change_feed_status_or_grow_state(spark, tmp_path):
    job = FeedStatus(spark, str(tmp_path), FINE_GRAINED_LAYOUT)
    feed_batch(job, ("2024-03-02 12:00", None), ("2024-03-01 12:00:01", 2))
    feed_batch(
        job, ("2024-03-01 12:00", 5, "2024-04-01"), ("2023-03-01", 5, "2024-04-01")
    )
    assert rows_of(job.result(), "aqi", "n_24h", "max_aqi_24h") == [(None, 2, 2)]
    assert job.recent.read().count() == 2


def test_later_reading_replaces_same_hour_in_daily_aqi(spark, tmp_path):
    job = DailyAqi(spark, str(tmp_path), registry(spark), FINE_GRAINED_LAYOUT)
    feed_batch(job, ("2024-03-01 10:00", 5), ("2024-03-01 11:00", 2))
    assert rows_of(job.result(), "n_hours", "avg_aqi") == [(2, 3.5)]
    feed_batch(job, ("2024-03-01 10:30", None))
    assert rows_of(job.result(), "n_hours", "avg_aqi") == [(2, 2.0)]


def test_newly_registered_city_is_included_from_next_batch(spark, tmp_path):
    registry_versions = iter([registry(spark).limit(0), registry(spark)])
    job = CleanUpsert(spark, str(tmp_path), lambda: next(registry_versions))
    feed_batch(job, ("2024-03-01 10:00", 1))
    feed_batch(job, ("2024-03-01 11:00", 2))
    assert rows_of(job.result(), "city", "aqi") == [("Alder", 2)]


def test_history_fetched_a_year_later_matches_live_reading(spark, tmp_path):
    job = LiveHistoryMatch(spark, str(tmp_path), FINE_GRAINED_LAYOUT)
    feed_batch(job, ("2023-03-01 10:20", 2))
    assert job.result().isEmpty()
    feed_batch(job, ("2023-03-01 10:00", 3, "2024-03-01"))
    assert rows_of(job.result(), "live_aqi", "history_aqi", "same_aqi") == [
        (2, 3, False)
    ]


@pytest.mark.parametrize(
    ("kind", "n_calls"), [(RawLanding, "count(*)"), (FetchHealth, "max(n_calls)")]
)
def test_crash_between_write_and_checkpoint_creates_no_duplicates(
    spark, tmp_path, monkeypatch, kind, n_calls
):
    input_path = str(tmp_path / "inbox")
    calls = [
        (n, "alder", None, None, at("2024-03-01"), status, "{}")
        for n, status in enumerate([200, 500, 200, None])
    ]
    make_dataframe(spark, schemas.CALLS, calls).repartitionByRange(
        2, "call_id"
    ).write.parquet(input_path)
    stream = (
        spark.readStream.schema(schemas.CALLS)
        .option("maxFilesPerTrigger", 1)
        .parquet(input_path)
    )
    failing_job, restarted_job = (kind(spark, str(tmp_path / "job")) for _ in range(2))

    def write_and_fail(batch):
        restarted_job.absorb(batch)
        raise OSError("made-up failure")

    monkeypatch.setattr(failing_job, "absorb", write_and_fail)
    with pytest.raises(StreamingQueryException):
        failing_job.catch_up(stream)
    assert rows_of(restarted_job.result(), n_calls) == [(2,)]
    restarted_job.catch_up(stream)
    assert rows_of(restarted_job.result(), n_calls) == [(4,)]


def test_large_document_batch_loads_without_broadcasting_hourly_readings(
    spark, tmp_path, written_plans
):
    n_cities, n_hours = 220, 500
    _, content = make_raw_file(
        "any",
        "2024-03-01",
        *(entry(str(at("2024-02-01") + n * HOUR)) for n in range(n_hours)),
    )
    files = make_dataframe(
        spark,
        schemas.RAW_FILES,
        [(f"raw/city_{n}/history.json", content) for n in range(n_cities)],
    )
    cities = make_dataframe(
        spark,
        schemas.REGISTRY,
        [(f"city_{n}", f"City {n}", "Norland", 0.0, 1.0) for n in range(n_cities)],
    )
    job = WarehouseRefresh(
        str(tmp_path), cities, Warehouse(spark, str(tmp_path / "warehouse"))
    )
    job.absorb(files_to_documents(files))
    assert job.result().count() == n_cities * n_hours
    assert (
        max(get_metric_values(written_plans, "BroadcastExchangeExec", "numOutputRows"))
        <= n_hours
    )
