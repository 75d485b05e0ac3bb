"""Run airlake's jobs on a lake: a folder with a registry, a raw zone, the clean data and the warehouse."""

import argparse
import logging
import os
import time
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from airlake.catalog import get_named_queries
from airlake.plans import clean, collect, hourly, load, publish, repair
from airlake.reports import cities
from airlake.session import configure_session
from airlake.sources.database import Database
from airlake.sources.file_tree import FileTree, TreeWatcher
from airlake.sources.folders import Folder
from airlake.sources.provider import HttpProvider, Provider, RecordedProvider
from airlake.sources.raw_zone import LandingZone, read_listed_documents
from airlake.sources.registry import read_registry
from airlake.sources.tables import Layout
from airlake.streaming.refresh import WarehouseRefresh
from airlake.warehouse.star import Star
from airlake.warehouse.store import Warehouse

# Secrets are taken from the environment, because arguments show in process lists and logs.
PROVIDER_KEY_ENV_VAR = "AIRLAKE_PROVIDER_KEY"
DATABASE_ENV_VARS = {
    "user": "AIRLAKE_DATABASE_USER",
    "password": "AIRLAKE_DATABASE_PASSWORD",
}


class _Commands:
    """One method per command. Each returns what should be shown: counts, a DataFrame or nothing."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options

    def collect(self):
        """Fetch every city's current reading into the raw zone."""
        return collect.collect_current(
            self._registry(), self._provider(), self._zone(), self.options.slices
        )

    def backfill(self):
        """Fetch every city's history into the raw zone."""
        as_of = self.options.as_of
        if self.options.only_gaps:
            requests = collect.build_gap_requests(
                self._registry(), self._warehouse().star(), as_of, self.options.windows
            )
        else:
            requests = collect.build_history_requests(
                self._registry(), as_of, self.options.windows
            )
        return collect.fetch_history(
            requests, self._provider(), self._zone(), window_by_window=True
        )

    def repair(self):
        """Fetch and load the hours that the warehouse lacks."""
        as_of = self.options.as_of
        n_windows = self.options.windows
        return repair.repair_gaps(
            self._registry(),
            as_of,
            self._provider(),
            self._zone(),
            self._warehouse(),
            n_windows,
        )

    def clean(self):
        """Rebuild the clean data from the whole raw zone."""
        if self.options.all_components:
            return clean.rebuild_with_all_components(
                self._path("raw"), self._registry(), self._clean(), self._zone()
            )
        return clean.rebuild_clean(
            self._path("raw"), self._registry(), self._clean(), self._zone()
        )

    def create(self):
        """Drop the warehouse's tables and create them again, empty."""
        warehouse = self._warehouse()
        if not self.options.drop and not warehouse.facts.read().isEmpty():
            raise SystemExit(
                f"{warehouse.folder.path} holds facts; add --drop to discard them"
            )
        warehouse.create()
        return warehouse.describe()

    def load(self):
        """Load the lake's clean data, or a CSV export, into the warehouse."""
        if self.options.csv:
            return load.load_csv(self.options.csv, self._warehouse())
        table = self._clean().table
        _require_directory(table.folder, "clean")
        return load.load_clean(table.read(), self._warehouse())

    def hourly(self):
        """Collect, clean and load, retrying a stage that fails."""
        stores = (self._path("raw"), self._zone(), self._clean(), self._warehouse())
        return hourly.run_hourly(
            self._registry(), self._provider(), *stores, n_slices=self.options.slices
        )

    def refresh(self):
        """Bring the warehouse up to date from the raw documents that are new since the last refresh."""
        watcher = TreeWatcher(
            FileTree(self.spark, self._path("raw")), self._path("refresh/files")
        )
        documents = read_listed_documents(watcher.tree, watcher.stream()).unionByName(
            self._zone().stream_documents()
        )
        job = WarehouseRefresh(self._path("refresh"), self._registry, self._warehouse())
        while True:
            started = time.monotonic()
            watcher.look()
            job.catch_up(documents)
            if self.options.every is None:
                return
            time.sleep(max(0.0, started + self.options.every - time.monotonic()))

    def publish(self):
        """Publish the warehouse to a relational database, and show the totals that it then holds."""
        credentials = {
            key: os.environ[name]
            for key, name in DATABASE_ENV_VARS.items()
            if name in os.environ
        }
        database = Database(self.spark, self.options.jdbc_url, credentials)
        if self.options.from_clean:
            _require_directory(self._clean().table.folder, "clean")
            publish.load_database(
                self._clean().table.read(), database, self._clean().quarantine
            )
        else:
            publish.publish_star(self._star(), database)
        return publish.control_totals(publish.read_star(database))

    def overview(self):
        """Report each city's number of facts and the dates that they span."""
        return cities.overview(self._star())

    def ranking(self):
        """Report the mean index per city, worst first."""
        return cities.mean_aqi_by_city(self._star())

    def trend(self):
        """Report one city's mean index per day."""
        return cities.daily_index(self._star(), self.options.city)

    def pollutants(self):
        """Report the mean particles and nitrogen dioxide per city."""
        return cities.mean_concentrations_by_city(self._star())

    def sql(self):
        """Run SQL on the warehouse's tables dim_city, dim_time and fact_aqi."""
        return self._star().sql(self.options.statement)

    def query(self):
        """Run a named query on a folder of Parquet snapshots."""
        return get_named_queries()[self.options.name](self.spark, self.options.folder)

    def _path(self, name: str) -> str:
        return f"{self.options.folder}/{name}"

    def _layout(self) -> Layout:
        return Layout(self.options.period, self.options.buckets)

    def _registry(self) -> DataFrame:
        return read_registry(
            self.spark, self.options.registry or self._path("registry.csv")
        )

    def _zone(self) -> LandingZone:
        return LandingZone(self.spark, self._path("landing"), self._layout())

    def _clean(self):
        return clean.CleanFolder(self.spark, self._path("clean"))

    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self._path("warehouse"), self._layout())

    def _star(self) -> Star:
        warehouse = self._warehouse()
        _require_directory(warehouse.folder, "load")
        return warehouse.star(self.options.since, self.options.until)

    def _provider(self) -> Provider:
        if self.options.recorded:
            return RecordedProvider(self.spark.read.parquet(self.options.recorded))
        if not os.environ.get(PROVIDER_KEY_ENV_VAR):
            raise SystemExit(f"set {PROVIDER_KEY_ENV_VAR} to the provider's key")
        return HttpProvider(
            self.options.provider_url,
            os.environ[PROVIDER_KEY_ENV_VAR],
            pause_seconds=self.options.pause,
            current_pause_seconds=self.options.current_pause,
            connections=self.options.connections,
        )


def _require_directory(folder: Folder, made_by: str) -> None:
    """An absent table reads as empty, which would make a mistyped path look like a lake without data."""
    if not folder.exists():
        raise SystemExit(
            f"{folder.path} does not exist; check the path, or run `{made_by}` first"
        )


def _instant(text: str) -> int:
    """The epoch second of an ISO date or time, which is in UTC unless it says otherwise."""
    instant = datetime.fromisoformat(text)
    return int(instant.replace(tzinfo=instant.tzinfo or UTC).timestamp())


def _seconds(interval: str) -> float:
    return pd.Timedelta(interval).total_seconds()


def _build_parser() -> argparse.ArgumentParser:
    common, dates, registry, provider, history = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    common.add_argument(
        "folder", help="the lake, or for `query` the folder of snapshots"
    )
    common.add_argument(
        "--output",
        help="write a table result to this new Parquet folder instead of showing it",
    )
    common.add_argument(
        "--rows", type=int, default=20, help="how many rows of a table result to show"
    )
    common.add_argument(
        "--period",
        choices=("month", "day"),
        default="month",
        help="partitions of new tables",
    )
    common.add_argument(
        "--buckets", type=int, default=1, help="city buckets per period of new tables"
    )
    dates.add_argument(
        "--since", type=date.fromisoformat, help="use only the facts from this date on"
    )
    dates.add_argument(
        "--until", type=date.fromisoformat, help="use only the facts up to this date"
    )
    registry.add_argument(
        "--registry",
        help="a .csv or Parquet table of cities (default: registry.csv in the lake)",
    )
    source = provider.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--provider-url",
        help=f"the base URL of the API; its key is in {PROVIDER_KEY_ENV_VAR}",
    )
    source.add_argument(
        "--recorded", help="a Parquet table of earlier calls to answer from"
    )
    provider.add_argument(
        "--pause",
        type=float,
        default=HttpProvider.pause_seconds,
        help="seconds per history call",
    )
    provider.add_argument(
        "--current-pause",
        type=float,
        default=0.0,
        help="seconds per call for a current reading",
    )
    provider.add_argument(
        "--slices", type=int, default=4, help="land current readings in this many parts"
    )
    provider.add_argument(
        "--connections",
        type=int,
        default=HttpProvider.connections,
        help="tasks that call",
    )
    history.add_argument(
        "--as-of",
        type=_instant,
        default=int(time.time()),
        help="an ISO date or time (default: now)",
    )
    history.add_argument(
        "--windows", type=int, default=collect.N_WINDOWS, help="how many 30-day windows"
    )

    parser = argparse.ArgumentParser(prog="airlake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        method: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            method.__name__, parents=[common, *parents], help=method.__doc__
        )
        added.set_defaults(run=method)
        return added

    command(_Commands.collect, registry, provider)
    backfill = command(_Commands.backfill, registry, provider, history)
    backfill.add_argument(
        "--only-gaps",
        action="store_true",
        help="ask only for hours that the warehouse lacks",
    )
    command(_Commands.repair, registry, provider, history)
    cleaning = command(_Commands.clean, registry)
    cleaning.add_argument(
        "--all-components",
        action="store_true",
        help="just the CSV, with every component ever sent",
    )
    command(_Commands.create).add_argument(
        "--drop", action="store_true", help="even if it holds facts"
    )
    command(_Commands.load).add_argument(
        "--csv", help="CSV files in the exchange format, possibly damaged"
    )
    command(_Commands.hourly, registry, provider)
    command(_Commands.refresh, registry).add_argument(
        "--every", type=_seconds, help="keep running, such as '1 hour'"
    )
    publishing = command(_Commands.publish, dates)
    publishing.add_argument("jdbc_url")
    publishing.add_argument(
        "--from-clean",
        action="store_true",
        help="load the clean data instead of the warehouse",
    )
    command(_Commands.overview, dates)
    command(_Commands.ranking, dates)
    command(_Commands.trend, dates).add_argument("city")
    command(_Commands.pollutants, dates)
    command(_Commands.sql, dates).add_argument("statement")
    command(_Commands.query).add_argument(
        "name", choices=get_named_queries(), metavar="name", help="%(choices)s"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command in the active Spark session, or in a new one."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("airlake").setLevel(logging.INFO)
    spark = configure_session(SparkSession.builder.appName("airlake").getOrCreate())
    result = options.run(_Commands(spark, options))
    if isinstance(result, DataFrame) and options.output:
        result.write.parquet(options.output)
    elif isinstance(result, DataFrame):
        result.show(options.rows, truncate=False)
    elif result is not None:
        print(result)
