"""Audits of failed provider API calls: failure counts and their impact on data freshness."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlake.functions.clock import MICROS_PER_DAY, MICROS_PER_SECOND, utc_date
from airlake.operators.latest import keep_last
from airlake.operators.timeline import running_max, with_window_columns
from airlake.schemas import DELIVERY_ORDER
from airlake.sources.provider import WINDOW, endpoint, succeeded


def summarize_failures(calls: DataFrame, retry_seconds: int = 600) -> DataFrame:
    """Count failed calls by date, endpoint and cause, and how many were retried successfully within `retry_seconds`."""
    request_keys = ["city_slug", *WINDOW]
    retry_micros = retry_seconds * MICROS_PER_SECOND
    call_counts = calls.groupBy(*request_keys, "fetched_at", "status").count()

    # Negating the timestamp turns the next-success lookup into a single-pass running aggregate.
    with_reverse_time = call_counts.withColumn("ago", -F.unix_micros("fetched_at"))
    success_ago = F.max(F.when(succeeded(), F.col("ago")))
    with_next_success = with_window_columns(
        with_reverse_time,
        request_keys,
        "ago",
        lambda window: {
            "success_ago": success_ago.over(
                window.rangeBetween(Window.unboundedPreceding, -1)
            )
        },
        before=retry_micros,
        block=MICROS_PER_DAY,
    )

    is_recovered = F.col("ago") - F.col("success_ago") <= retry_micros
    cause = F.coalesce(F.col("status").cast("string"), F.lit("no_answer")).alias(
        "cause"
    )
    return (
        with_next_success.filter(~succeeded())
        .groupBy(utc_date("fetched_at").alias("fetch_date"), endpoint(), cause)
        .agg(
            F.sum("count").alias("n_failed"),
            F.count_distinct("city_slug").alias("n_cities"),
            F.sum(F.when(is_recovered, F.col("count")).otherwise(0)).alias(
                "n_recovered"
            ),
        )
    )


def get_latest_reading_at_failure(calls: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the city's latest fetched reading and its age as of each failed call.

    The as-of join unions failures and readings into one timeline per city and forward-fills the latest reading,
    which avoids joining each call to all earlier readings. Most fetches have no failure between them, so their
    timestamps are bucketed to keep the timeline small.
    """
    event_keys = ["city_slug", "at"]
    failures = calls.filter(~succeeded()).withColumn("at", F.unix_micros("fetched_at"))
    bucketed = _bucket_fetch_times(_get_candidate_readings(readings), failures)
    reading = F.struct("observed_at", *DELIVERY_ORDER, "aqi", "pm2_5").alias("newest")

    events = bucketed.select(*event_keys, reading).unionByName(
        failures.select(event_keys), allowMissingColumns=True
    )
    is_failure = F.col("newest").isNull().alias("is_failure")
    timeline = events.groupBy(*event_keys, is_failure).agg(
        F.max("newest").alias("newest")
    )
    latest_at_failure = running_max(
        timeline, ["city_slug"], "at", "newest", block=MICROS_PER_DAY
    ).filter("is_failure")
    return failures.join(latest_at_failure, event_keys).select(
        "call_id",
        "city_slug",
        F.col("fetched_at").alias("failed_at"),
        "newest.observed_at",
        "newest.aqi",
        "newest.pm2_5",
        (F.unix_seconds("fetched_at") - F.unix_seconds("newest.observed_at")).alias(
            "age_seconds"
        ),
    )


def _get_candidate_readings(readings: DataFrame) -> DataFrame:
    """Reduce the readings of each fetch to the first entry and the latest of the remaining entries.

    First entries skip the aggregation: responses from the current endpoint have only one entry, so aggregating
    them would add a shuffle without reducing the row count.
    """
    fetched = readings.filter(F.col("fetched_at").isNotNull())
    fetched = fetched.select(
        "city_slug", "observed_at", *DELIVERY_ORDER, "aqi", "pm2_5"
    )
    is_first = F.col("pos").eqNullSafe(0)
    latest = keep_last(
        fetched.filter(~is_first),
        ["city_slug", "fetched_at"],
        ["observed_at", "source_file", "pos"],
    )
    return fetched.filter(is_first).unionByName(latest)


def _bucket_fetch_times(readings: DataFrame, failures: DataFrame) -> DataFrame:
    """Add `at`, the fetch time rounded up to a shared bucket boundary without crossing a failure.

    Fetches up to a day's first failure take that failure's timestamp. Fetches after its last failure, or on a day
    with none, take the next midnight. The number of days with failures grows with the data, so a shuffle hash join
    is used to have each task hash only its own partition.
    """
    fetch_micros = F.unix_micros("fetched_at")
    day_end = fetch_micros - F.pmod(fetch_micros, MICROS_PER_DAY) + MICROS_PER_DAY
    failure_bounds = failures.groupBy("city_slug", day_end.alias("day_end")).agg(
        F.min("at").alias("first_failure"), F.max("at").alias("last_failure")
    )
    same_day_bucket = F.when(
        fetch_micros <= F.col("last_failure"), F.greatest(fetch_micros, "first_failure")
    )
    return (
        readings.withColumn("day_end", day_end)
        .join(failure_bounds.hint("shuffle_hash"), ["city_slug", "day_end"], "left")
        .withColumn("at", F.coalesce(same_day_bucket, "day_end"))
    )
