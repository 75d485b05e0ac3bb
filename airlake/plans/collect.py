"""Fetch current or historical readings from a provider and land the responses in the raw zone."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR
from airlake.operators.latest import keep_last
from airlake.schemas import CITY_KEY
from airlake.sources.folders import Staging, materialize
from airlake.sources.provider import WINDOW, Provider, is_history
from airlake.sources.raw_zone import LandingZone, classify_calls
from airlake.warehouse.star import Star

# A backfill covers about a year, in windows of 30 days.
N_WINDOWS = 12
WINDOW_SECONDS = 30 * SECONDS_PER_DAY

_CITY_WINDOW = ["city_slug", *WINDOW]


def build_current_requests(registry: DataFrame) -> DataFrame:
    """Build one request per registered city for its current reading."""
    return registry.selectExpr(
        "city_slug",
        "latitude",
        "longitude",
        *(f"CAST(NULL AS BIGINT) AS {bound}" for bound in WINDOW),
    )


def build_history_requests(
    registry: DataFrame, as_of: int, n_windows: int = N_WINDOWS
) -> DataFrame:
    """Expand each registry row into contiguous windows ending at epoch second `as_of`, numbered oldest first."""
    if n_windows < 1:
        raise ValueError("a backfill needs at least one window")
    windows = registry.withColumn(
        "window_no", F.explode(F.sequence(F.lit(1), F.lit(n_windows)))
    )
    end_epoch = as_of - (n_windows - F.col("window_no")).cast("bigint") * WINDOW_SECONDS
    return windows.withColumns(
        {"start_epoch": end_epoch - WINDOW_SECONDS, "end_epoch": end_epoch}
    )


def build_gap_requests(
    registry: DataFrame, warehouse: Star, as_of: int, n_windows: int = N_WINDOWS
) -> DataFrame:
    """Build history requests only for windows with hours missing from the warehouse.

    Each request is narrowed to span the first to the last missing hour of its window, and includes `n_missing`.
    `as_of` is truncated to the hour.
    """
    as_of -= as_of % SECONDS_PER_HOUR
    window_hours = WINDOW_SECONDS // SECONDS_PER_HOUR
    first_hour = as_of // SECONDS_PER_HOUR - n_windows * window_hours
    hour_offset = F.col("epoch_hour") - first_hour
    stored_hours = (
        warehouse.timed_facts()
        .filter(hour_offset.between(0, n_windows * window_hours - 1))
        .groupBy(
            "id_city",
            (F.floor(hour_offset / window_hours) + 1).cast("int").alias("window_no"),
        )
        .agg(F.collect_list((hour_offset % window_hours).cast("int")).alias("stored"))
    )
    stored_hours = warehouse.named(stored_hours).select(
        *CITY_KEY, "window_no", "stored"
    )
    windows = build_history_requests(registry, as_of, n_windows).join(
        stored_hours, [*CITY_KEY, "window_no"], "left"
    )
    missing_hours = F.expr(
        f"array_except(sequence(0, {window_hours - 1}), coalesce(stored, array()))"
    )
    return (
        windows.filter(F.coalesce(F.array_size("stored"), F.lit(0)) < window_hours)
        .withColumn("missing", missing_hours)
        .select(
            "city_slug",
            "window_no",
            "latitude",
            "longitude",
            (F.col("start_epoch") + F.array_min("missing") * SECONDS_PER_HOUR).alias(
                "start_epoch"
            ),
            (F.col("start_epoch") + F.array_max("missing") * SECONDS_PER_HOUR).alias(
                "end_epoch"
            ),
            F.array_size("missing").alias("n_missing"),
        )
    )


def collect_current(
    registry: DataFrame,
    provider: Provider,
    landing_zone: LandingZone,
    n_slices: int = 1,
) -> dict[str, int]:
    """Fetch and land every city's current reading. Return the number of calls per outcome.

    Cities are split into `n_slices` batches, each landed before the next is fetched, so an interruption loses at most one.
    """
    if n_slices < 1:
        raise ValueError("a collection needs at least one slice")
    counts = Counter()
    for slice_index in range(n_slices):
        requests = build_current_requests(
            registry.filter(F.pmod(F.xxhash64("city_slug"), n_slices) == slice_index)
        )
        with Staging(landing_zone.spark) as staging:
            counts.update(
                landing_zone.land(
                    staging.keep(classify_calls(provider.answer(requests)))
                )
            )
    return dict(counts)


def backfill(
    registry: DataFrame,
    provider: Provider,
    landing_zone: LandingZone,
    as_of: int,
    n_windows: int = N_WINDOWS,
) -> DataFrame:
    """Fetch and land every city's history up to `as_of`; see `fetch_history`."""
    return fetch_history(
        build_history_requests(registry, as_of, n_windows), provider, landing_zone
    )


def fetch_history(
    requests: DataFrame,
    provider: Provider,
    landing_zone: LandingZone,
    window_by_window: bool = False,
) -> DataFrame:
    """Land the latest successful response to each history request, and return the outcome of every request.

    Windows that have already landed are skipped, so a rerun only retries the rest. With `window_by_window`,
    each window lands before the next is fetched, so an interruption wastes few calls to a slow provider.
    """
    if window_by_window:
        requests = materialize(requests)
        for (window_no,) in sorted(requests.select("window_no").distinct().collect()):
            _fetch_pending(
                requests.filter(F.col("window_no") == window_no), provider, landing_zone
            )
    else:
        _fetch_pending(requests, provider, landing_zone)
    return _get_window_outcomes(requests, landing_zone)


def _fetch_pending(
    requests: DataFrame, provider: Provider, landing_zone: LandingZone
) -> None:
    pending_requests = requests.join(
        landing_zone.payloads.read().filter(is_history()), _CITY_WINDOW, "left_anti"
    )
    with Staging(landing_zone.spark) as staging:
        classified_calls = staging.keep(
            classify_calls(provider.answer(pending_requests))
        )
        successful_calls = classified_calls.filter("outcome = 'landed'").select(
            *_CITY_WINDOW, "fetched_at", "call_id"
        )
        latest_calls = keep_last(
            successful_calls, _CITY_WINDOW, ["fetched_at", "call_id"]
        )
        latest_calls = staging.keep(
            latest_calls.selectExpr("city_slug", "call_id", "true AS is_latest")
        )
        outcome = F.expr(
            "IF(outcome = 'landed' AND is_latest IS NULL, 'superseded', outcome)"
        )
        landing_zone.land(
            classified_calls.join(
                latest_calls, ["city_slug", "call_id"], "left"
            ).withColumn("outcome", outcome)
        )


def _get_window_outcomes(requests: DataFrame, landing_zone: LandingZone) -> DataFrame:
    latest_landed_call = F.expr(
        "max(IF(outcome = 'landed', struct(fetched_at, call_id, file_path, n_entries), NULL))"
    )
    calls = landing_zone.calls().filter(is_history())
    call_stats = calls.groupBy(_CITY_WINDOW).agg(
        F.count("*").alias("n_calls"), latest_landed_call.alias("landed")
    )
    return requests.join(call_stats, _CITY_WINDOW, "left").selectExpr(
        "city_slug",
        "window_no",
        *WINDOW,
        "coalesce(n_calls, 0) AS n_calls",
        "CASE WHEN landed IS NOT NULL THEN 'landed' WHEN n_calls > 0 THEN 'failed' ELSE 'unanswered' END outcome",
        "landed.call_id",
        "landed.file_path",
        "landed.n_entries",
    )
