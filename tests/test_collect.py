"""Tests for collection and backfill. The provider URL, API key and responses are fake; no network calls are made."""

import io
import json
import urllib.error
import urllib.request
from unittest.mock import Mock
from urllib.parse import parse_qsl, urlsplit

import pytest

from airlake import schemas
from airlake.plans.collect import (
    WINDOW_SECONDS,
    backfill,
    collect_current,
    fetch_history,
    build_history_requests,
)
from airlake.plans.repair import repair_gaps
from airlake.sources.provider import (
    HttpProvider,
    RecordedHistoryProvider,
    RecordedProvider,
    http_get,
)
from airlake.sources.raw_zone import LandingZone
from airlake.warehouse.store import Warehouse
from tests.builders import (
    HOUR,
    at,
    entry,
    list_data_files,
    make_dataframe,
    get_metric_values,
    payload,
    registry,
    rows_of,
    make_star_schema,
)

URL = "https://provider.invalid/v1"
API_KEY = "made-up key"
AS_OF = 1709510400


def make_echo_provider(fail_for: str = "never", **overrides) -> HttpProvider:
    """Build a provider that echoes each request's URL and timeout, but times out for URLs containing `fail_for`."""

    def transport(url: str, timeout: float) -> tuple[int, str]:
        if fail_for in url:
            raise TimeoutError(f"no answer from {url}")
        return 200 if url.endswith("&appid=made-up+key") else 401, json.dumps(
            {"url": url, "timeout": timeout}
        )

    return HttpProvider(
        URL,
        API_KEY,
        transport=transport,
        **{"pause_seconds": 0, "connections": 2, **overrides},
    )


@pytest.fixture
def zone(spark, tmp_path):
    return LandingZone(spark, str(tmp_path))


def test_collection_isolates_city_failures_and_redacts_api_key(spark, zone):
    provider = make_echo_provider(fail_for="lat=28.6")
    assert collect_current(registry(spark), provider, zone) == {
        "landed": 1,
        "failed": 1,
    }
    assert json.loads(zone.payloads.read().first().body) == {
        "url": f"{URL}/air_pollution?lat=48.800000&lon=2.300000&appid=***",
        "timeout": 15,
    }
    failure = zone.failures.read().first()
    assert (failure.city_slug, failure.status) == (
        "new_birch",
        None,
    ) and "TimeoutError" in failure.error
    assert "made-up" not in f"{zone.calls().collect()} {provider}"


def test_collection_is_idempotent(spark, zone, tmp_path):
    fetched_at = at("2024-03-01 12:00:00")
    responses = [(200, payload()), (200, payload()), (200, "cut {"), (503, "busy")]
    calls_df = make_dataframe(
        spark,
        schemas.CALLS,
        [
            (i, "alder", None, 0, fetched_at, *response)
            for i, response in enumerate(responses)
        ],
    )
    collect_current(registry(spark), RecordedProvider(calls_df), zone)
    files = list_data_files(tmp_path)
    collect_current(registry(spark), RecordedProvider(calls_df), zone)
    assert list_data_files(tmp_path) == files
    assert rows_of(zone.payloads.read(), "call_id", "body") == [
        (0, payload()),
        (1, payload()),
    ]
    assert rows_of(zone.failures.read(), "status", "body") == responses[2:]


def test_backfill_rerun_retries_only_failed_windows(spark, zone):
    first_run_df = backfill(
        registry(spark),
        make_echo_provider(fail_for=f"end={AS_OF}"),
        zone,
        AS_OF,
        n_windows=2,
    )
    assert set(rows_of(first_run_df, "window_no", "outcome", "n_calls")) == {
        (1, "landed", 1),
        (2, "failed", 1),
    }
    second_run_df = backfill(
        registry(spark), make_echo_provider(), zone, AS_OF, n_windows=2
    )
    assert set(rows_of(second_run_df, "window_no", "outcome", "n_calls")) == {
        (1, "landed", 1),
        (2, "landed", 2),
    }

    call = (
        zone.payloads.read()
        .filter(f"city_slug = 'alder' AND end_epoch = {AS_OF}")
        .first()
    )
    url = urlsplit(json.loads(call.body)["url"])
    assert url.path == "/v1/air_pollution/history"
    assert [float(value) for _, value in parse_qsl(url.query)[:4]] == [
        48.8,
        2.3,
        AS_OF - WINDOW_SECONDS,
        AS_OF,
    ]


def test_interrupted_history_fetch_keeps_completed_windows(spark, zone):
    requests_df = build_history_requests(registry(spark), AS_OF, n_windows=2)
    failing_provider = Mock(
        answer=Mock(
            side_effect=[
                make_echo_provider().answer(requests_df.filter("window_no = 1")),
                OSError,
            ]
        )
    )
    with pytest.raises(OSError):
        fetch_history(requests_df, failing_provider, zone, window_by_window=True)
    assert rows_of(zone.payloads.read(), "end_epoch") == [(AS_OF - WINDOW_SECONDS,)] * 2


def test_backfill_from_recorded_calls_is_idempotent(spark, zone):
    window = ("alder", AS_OF - WINDOW_SECONDS, AS_OF, at("2024-03-04"))
    calls = [
        (call_id, *window, status, "{}")
        for call_id, status in enumerate([200, 200, 500])
    ]
    provider = RecordedProvider(make_dataframe(spark, schemas.CALLS, calls))
    for _ in range(2):
        outcomes_df = backfill(registry(spark), provider, zone, AS_OF, n_windows=1)
        assert rows_of(outcomes_df, "outcome", "n_calls", "call_id") == [
            ("landed", 3, 1),
            ("unanswered", 0, None),
        ]


def test_backfill_calls_are_rate_limited(spark, zone):
    assert HttpProvider(URL, API_KEY).pause_seconds == 1
    backfill(
        registry(spark),
        make_echo_provider(pause_seconds=0.1, connections=1),
        zone,
        AS_OF,
        n_windows=2,
    )
    fetch_times = [fetched_at for (fetched_at,) in rows_of(zone.calls(), "fetched_at")]
    assert (
        len(fetch_times) == 4
        and (fetch_times[-1] - fetch_times[0]).total_seconds() > 0.25
    )


def test_current_readings_use_separate_rate_limit(spark, zone):
    assert collect_current(
        registry(spark), make_echo_provider(pause_seconds=3600), zone
    ) == {"landed": 2}


def test_interrupted_collection_keeps_completed_slices(spark, zone):
    cities_df = make_dataframe(
        spark, schemas.REGISTRY, [(f"c{n}", "C", "N", float(n), 0.0) for n in range(40)]
    )
    handlers = iter([make_echo_provider().answer, Mock(side_effect=OSError)])
    with pytest.raises(OSError):
        collect_current(
            cities_df,
            Mock(answer=lambda requests: next(handlers)(requests)),
            zone,
            n_slices=2,
        )
    assert 10 < zone.payloads.read().count() < 30


def test_repair_requests_exact_gap_range_and_preserves_existing_facts(
    spark, zone, tmp_path
):
    as_of = at("2024-03-04 09:17:23")
    hour_starts = [
        as_of.replace(minute=0, second=0) - n * HOUR
        for n in range(1441)
        if n not in (0, 2)
    ]
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.restore(
        make_star_schema(
            spark, [{"id_city": 1, "start": start, "aqi": 1} for start in hour_starts]
        )
    )
    response_body = payload(
        *(
            entry(f"2024-03-04 {time}", 5)
            for time in ("06:59:59", "07:00:00", "09:17:24")
        ),
        {"dt": 1},
    )
    provider = HttpProvider(
        URL,
        API_KEY,
        pause_seconds=0,
        transport=lambda url, timeout: (200, response_body),
    )
    cities_df = registry(spark).limit(1).replace("Alder", "City 1")
    as_of_epoch = int(as_of.timestamp())

    first_run, second_run = (
        repair_gaps(cities_df, as_of_epoch, provider, zone, warehouse, n_windows=2)
        for _ in range(2)
    )
    assert [
        (run.missing_before, run.requests, run.missing_after)
        for run in (first_run, second_run)
    ] == [(2, 1, 1), (1, 1, 1)]
    assert rows_of(
        zone.payloads.read(), f"{as_of_epoch} - start_epoch", "end_epoch"
    ) == [(1043, as_of_epoch), (8243, as_of_epoch)]
    assert rows_of(warehouse.star().flat().filter("aqi = 5"), "hour") == [(7,)]
    assert set(rows_of(warehouse.quarantine.read(), "reason")) == {("incomplete",)}


def test_repair_does_not_broadcast_existing_facts(spark, zone, tmp_path, written_plans):
    as_of = at("2024-03-04 09:00")
    city_ids = range(1, 81)
    facts = [
        {"id_city": city_id, "start": as_of - n * HOUR, "aqi": 1}
        for city_id in city_ids
        for n in range(1, 201)
    ]
    warehouse = Warehouse(spark, str(tmp_path / "warehouse")).restore(
        make_star_schema(spark, facts)
    )
    cities_df = make_dataframe(
        spark,
        schemas.REGISTRY,
        [(f"city_{n}", f"City {n}", "Norland", 0.0, 1.0) for n in city_ids],
    )
    response_body = payload(entry("2024-03-04 08:00", 5), entry("2024-03-04 09:00", 5))
    provider = RecordedHistoryProvider(
        make_dataframe(
            spark, schemas.CALLS, [(1, "city_1", 1, 2, as_of, 200, response_body)]
        )
    )

    assert repair_gaps(
        cities_df, int(as_of.timestamp()), provider, zone, warehouse
    ).load.fact_aqi == {"inserted": 1}
    n_hours = warehouse.hours.read().count()
    assert (
        max(get_metric_values(written_plans, "BroadcastExchangeExec", "numOutputRows"))
        <= n_hours
        == 201
    )


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(
            url, 429, "Too Many Requests", {}, io.BytesIO(b"slow down")
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert http_get(URL, 15) == (429, "slow down")


@pytest.mark.parametrize(("url", "key"), [("file:///answers", API_KEY), (URL, "")])
def test_provider_requires_http_url_and_api_key(url, key):
    with pytest.raises(ValueError):
        HttpProvider(url, key)
