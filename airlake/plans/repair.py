"""Warehouse gap repair: detect missing hours, then fetch, land and load only the history needed to fill them."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.functions.clock import SECONDS_PER_HOUR, epoch_hour
from airlake.plans.clean import deduplicate_readings, flatten_and_classify
from airlake.plans.collect import N_WINDOWS, WINDOW_SECONDS, build_history_requests
from airlake.plans.load import LoadCounts, load_clean
from airlake.schemas import CITY_KEY
from airlake.sources.folders import Staging
from airlake.sources.provider import Provider, succeeded
from airlake.sources.raw_zone import LandingZone, calls_to_documents, classify_calls
from airlake.warehouse.store import Warehouse

log = logging.getLogger(__name__)

_WINDOW_HOURS = WINDOW_SECONDS // SECONDS_PER_HOUR


@dataclass(frozen=True)
class RepairCounts:
    """Missing hours for registered cities before and after a repair, plus request, call and load counts."""

    missing_before: int
    requests: int
    calls: dict[str, int]
    load: LoadCounts
    missing_after: int


def repair_gaps(
    registry: DataFrame,
    as_of: int,
    provider: Provider,
    landing_zone: LandingZone,
    warehouse: Warehouse,
    n_windows: int = N_WINDOWS,
) -> RepairCounts:
    """Backfill missing hourly facts in the 30-day windows up to and including `as_of` (epoch seconds).

    All API calls, including failures, are recorded in `landing_zone`. Only readings for missing hours are loaded,
    so existing facts are never modified and a rerun inserts nothing unless the provider returns new data.
    """
    start_epoch = as_of - n_windows * WINDOW_SECONDS
    first_hour = start_epoch // SECONDS_PER_HOUR
    last_hour = as_of // SECONDS_PER_HOUR
    star = warehouse.star()
    cities = registry.select(*CITY_KEY).distinct()
    with Staging(warehouse.spark) as staging:
        facts = star.timed_facts().filter(
            F.col("epoch_hour").between(first_hour, last_hour)
        )
        existing_hours = (
            star.named(facts)
            .join(cities, list(CITY_KEY), "left_semi")
            .select(*CITY_KEY, "epoch_hour")
        )
        existing_hours, existing_stats = staging.keep_with(
            existing_hours, n=F.count("*")
        )
        requests, request_stats = staging.keep_with(
            _build_repair_requests(registry, existing_hours, as_of, n_windows),
            n=F.count("*"),
        )

        classified_calls = staging.keep(classify_calls(provider.answer(requests)))
        call_counts = landing_zone.land(classified_calls)
        readings = staging.keep(
            flatten_and_classify(
                calls_to_documents(classified_calls.filter(succeeded())), registry
            )
        )
        warehouse.quarantine.add("raw", readings)

        gap_readings = readings.filter(
            F.unix_seconds("observed_at").between(start_epoch, as_of)
        )
        gap_readings = gap_readings.withColumn("epoch_hour", epoch_hour("observed_at"))
        # Force a sort-merge join: consecutive hours compress so well in Parquet that Spark would
        # underestimate the table size and broadcast millions of rows.
        gap_readings = gap_readings.join(
            existing_hours.hint("merge"), existing_hours.columns, "left_anti"
        )
        load_counts = load_clean(deduplicate_readings(gap_readings), warehouse)

    n_missing = cities.count() * (last_hour - first_hour + 1) - existing_stats["n"]
    counts = RepairCounts(
        n_missing,
        request_stats["n"],
        call_counts,
        load_counts,
        n_missing - sum(load_counts.fact_aqi.values()),
    )
    log.info("repaired %s: %s", warehouse.folder.path, counts)
    return counts


def _build_repair_requests(
    registry: DataFrame, existing_hours: DataFrame, as_of: int, n_windows: int
) -> DataFrame:
    """Build a request for each city and window with gaps, covering its first through last missing hour.

    Window bounds are inclusive, so a boundary hour belongs to both adjacent windows.
    """
    hour_offset = F.col("epoch_hour") - (
        as_of // SECONDS_PER_HOUR - n_windows * _WINDOW_HOURS
    )
    window_no = F.explode(
        F.sequence(
            F.ceil(hour_offset / _WINDOW_HOURS),
            F.floor(hour_offset / _WINDOW_HOURS) + 1,
        )
    )
    grouped_hours = existing_hours.withColumn("window_no", window_no).groupBy(
        *CITY_KEY, "window_no"
    )
    existing_by_window = grouped_hours.agg(F.collect_list("epoch_hour").alias("stored"))
    expected_hours = F.sequence(
        *(
            F.floor(F.col(bound) / SECONDS_PER_HOUR)
            for bound in ("start_epoch", "end_epoch")
        )
    )
    return (
        build_history_requests(registry, as_of, n_windows)
        .join(existing_by_window.hint("merge"), [*CITY_KEY, "window_no"], "left")
        .filter(F.coalesce(F.array_size("stored"), F.lit(0)) <= _WINDOW_HOURS)
        .withColumn(
            "missing", F.array_except(expected_hours, F.coalesce("stored", F.array()))
        )
        .select(
            "city_slug",
            "latitude",
            "longitude",
            F.greatest("start_epoch", F.array_min("missing") * SECONDS_PER_HOUR).alias(
                "start_epoch"
            ),
            F.least(
                "end_epoch", (F.array_max("missing") + 1) * SECONDS_PER_HOUR - 1
            ).alias("end_epoch"),
        )
    )
