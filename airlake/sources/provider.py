"""Providers of air-quality readings. A provider turns a DataFrame of requests into a DataFrame of API calls.

A request has `city_slug`, `latitude`, `longitude`, `start_epoch` and `end_epoch`. It fetches history if both
bounds are set, and the current reading otherwise. Calls have the schema `schemas.CALLS`.
"""

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from http.client import HTTPException
from typing import Protocol

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = ("start_epoch", "end_epoch")

# The provider's two endpoints, and the query parameter for the API key.
CURRENT_PATH = "/air_pollution"
HISTORY_PATH = "/air_pollution/history"
API_KEY_PARAMETER = "appid"

_RESPONSES_PER_BATCH = 64


def is_history() -> Column:
    """Return whether a request or call is for history, meaning both bounds are non-null and non-zero."""
    return F.expr("coalesce(start_epoch <> 0 AND end_epoch <> 0, false)")


def endpoint() -> Column:
    """Return the endpoint name: 'history' or 'current'."""
    return F.when(is_history(), "history").otherwise("current").alias("endpoint")


def succeeded() -> Column:
    """Return whether a call received HTTP status 200. The result is never null."""
    return F.col("status").eqNullSafe(200)


def request_path() -> Column:
    """Build the endpoint path and query string of a request, without the API key."""
    coordinates = "'?lat=', format_string('%.6f', latitude), '&lon=', format_string('%.6f', longitude)"
    history_path = F.expr(
        f"concat('{HISTORY_PATH}', {coordinates}, '&start=', start_epoch, '&end=', end_epoch)"
    )
    return F.when(is_history(), history_path).otherwise(
        F.expr(f"concat('{CURRENT_PATH}', {coordinates})")
    )


class Provider(Protocol):
    """Interface for fetching responses to air-quality requests."""

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Return the calls for the requests. Evaluating the result may call the API, so materialize it only once."""


@dataclass(frozen=True)
class RecordedProvider:
    """Replays a log of recorded calls, including failures and retries."""

    calls: DataFrame

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Return recorded calls matching on city and window. Current requests match all of the city's current calls."""
        window_cols = (
            F.when(is_history(), F.col(name)).otherwise(0).alias(name)
            for name in WINDOW
        )
        join_key = F.struct("city_slug", *window_cols).alias("asked")
        return (
            self.calls.select("*", join_key)
            .join(requests_df.select(join_key), "asked", "left_semi")
            .drop("asked")
        )


@dataclass(frozen=True)
class RecordedHistoryProvider:
    """Replays all recorded history calls for each requested city, regardless of window."""

    calls: DataFrame

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Return each matching history call once, even if its city has multiple requests."""
        cities_df = requests_df.select("city_slug").distinct()
        return (
            self.calls.filter(is_history())
            .join(cities_df, "city_slug", "left_semi")
            .select(self.calls.columns)
        )


def http_get(url: str, timeout_seconds: float) -> tuple[int, str]:
    """Send a GET request and return the status and body. Raises only if no response is received."""
    try:
        response = urllib.request.urlopen(url, timeout=timeout_seconds)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class HttpProvider:
    """Calls the provider's web API from the executors.

    Requests are distributed across `connections` tasks. The tasks are staggered so that together they start one
    history call every `pause_seconds`, and a slow response does not block the other tasks. Current readings must
    all be fetched within the hour, so they have a separate rate limit, disabled by default. The API key is added
    inside the task and redacted from responses and errors, so it never appears in a query plan, table or log.
    """

    base_url: str
    key: str = field(repr=False)
    timeout_seconds: float = 15.0
    pause_seconds: float = 1.0
    current_pause_seconds: float = 0.0
    connections: int = 8
    transport: Callable[[str, float], tuple[int, str]] = http_get

    def __post_init__(self):
        if not self.key or urllib.parse.urlsplit(self.base_url).scheme not in (
            "http",
            "https",
        ):
            raise ValueError("a provider needs an http(s) base URL and a key")

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Make one call per request. A call with no response records an `error` and does not stop the others."""
        paths_df = requests_df.select(
            "city_slug", *WINDOW, request_path().alias("path")
        )
        schema = f"{paths_df.schema.toDDL()}, micros BIGINT, status INT, body STRING, error STRING"
        responses_df = paths_df.repartition(self.connections).mapInArrow(
            self._call_all, schema
        )
        return responses_df.select(
            F.shiftrightunsigned(F.xxhash64("city_slug", "path", "micros"), 1).alias(
                "call_id"
            ),
            "city_slug",
            *WINDOW,
            F.timestamp_micros("micros").alias("fetched_at"),
            "status",
            "body",
            "error",
        )

    def _call_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        response_schema = pa.schema(
            {
                "micros": pa.int64(),
                "status": pa.int32(),
                "body": pa.utf8(),
                "error": pa.utf8(),
            }
        )
        limiters = {
            CURRENT_PATH: self._turns(
                TaskContext.get().partitionId(), self.current_pause_seconds
            ),
            HISTORY_PATH: self._turns(
                TaskContext.get().partitionId(), self.pause_seconds
            ),
        }
        for batch in batches:
            for offset in range(0, len(batch), _RESPONSES_PER_BATCH):
                requests = batch.slice(offset, _RESPONSES_PER_BATCH)
                calls = [
                    self._call(path, limiters[path.partition("?")[0]])
                    for path in requests["path"].to_pylist()
                ]
                responses = pa.RecordBatch.from_pylist(calls, response_schema)
                yield pa.record_batch(
                    requests.columns + responses.columns,
                    requests.schema.names + response_schema.names,
                )

    def _turns(self, connection_index: int, pause_seconds: float) -> Iterator[None]:
        """Rate-limit a connection by sleeping until its next call is allowed, then yielding."""
        next_call_at = time.monotonic() + connection_index * pause_seconds
        while True:
            time.sleep(max(0.0, next_call_at - time.monotonic()))
            next_call_at = time.monotonic() + self.connections * pause_seconds
            yield

    def _call(self, path: str, limiter: Iterator[None]) -> dict:
        next(limiter)
        url = f"{self.base_url.rstrip('/')}{path}&{API_KEY_PARAMETER}={urllib.parse.quote_plus(self.key)}"
        try:
            status, body = self.transport(url, self.timeout_seconds)
            result = {"status": status, "body": self._without_key(body)}
        except (OSError, HTTPException) as error:
            result = {"error": self._without_key(f"{type(error).__name__}: {error}")}
        return {**result, "micros": time.time_ns() // 1000}

    def _without_key(self, text: str) -> str:
        return text.replace(self.key, "***").replace(
            urllib.parse.quote_plus(self.key), "***"
        )
