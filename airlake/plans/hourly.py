"""Hourly pipeline: collect, clean and load. Can be triggered by any scheduler."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame

from airlake.plans.clean import CleanCounts, CleanFolder, rebuild_clean
from airlake.plans.collect import collect_current
from airlake.plans.load import LoadCounts, load_clean
from airlake.sources.provider import Provider
from airlake.sources.raw_zone import LandingZone
from airlake.warehouse.store import Warehouse

log = logging.getLogger(__name__)

Counts = TypeVar("Counts")


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum number of retries for a failed stage and the delay between attempts."""

    times: int = 2
    delay_seconds: float = 300.0

    def run(self, name: str, stage: Callable[[], Counts]) -> Counts:
        """Run a stage with retries, propagating the exception if the final attempt fails."""
        for _ in range(self.times):
            try:
                return stage()
            except Exception:
                log.warning(
                    "%s failed; trying again in %s s",
                    name,
                    self.delay_seconds,
                    exc_info=True,
                )
                time.sleep(self.delay_seconds)
        return stage()


DEFAULT_RETRY = RetryPolicy()


@dataclass(frozen=True)
class RunCounts:
    """Counts reported by each pipeline stage."""

    collect: dict[str, int]
    clean: CleanCounts
    load: LoadCounts


def run_hourly(
    registry: DataFrame,
    provider: Provider,
    raw_files: DataFrame | str,
    landing_zone: LandingZone,
    clean_output: CleanFolder,
    warehouse: Warehouse,
    retry_policy: RetryPolicy = DEFAULT_RETRY,
    n_slices: int = 1,
) -> RunCounts:
    """Ingest current readings into `landing_zone`, rebuild the clean data from it and `raw_files`, and load the result.

    Stages are idempotent and exchange data through storage, so each can be retried independently.
    The rebuild reads the full history; `streaming.refresh` produces the same result incrementally.
    """
    collect_counts = retry_policy.run(
        "collect", lambda: collect_current(registry, provider, landing_zone, n_slices)
    )
    clean_counts = retry_policy.run(
        "clean", lambda: rebuild_clean(raw_files, registry, clean_output, landing_zone)
    )
    load_counts = retry_policy.run(
        "load", lambda: load_clean(clean_output.table.read(), warehouse)
    )
    return RunCounts(collect_counts, clean_counts, load_counts)
