"""Folder operations on any filesystem that Spark supports, and staging space in the cluster's shared folder."""

import json
import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from typing import Any

from pyarrow import fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession

# Writer options that set a file name prefix marking the output as safe for later jobs to overwrite.
MARKED = {"mapreduce.output.basename": "part-airlake"}
CLEARED = {"mapreduce.output.basename": "_cleared-airlake"}

# Glob for marked files, commit markers, temporary commit folders and table metadata.
_OWN_ENTRIES = "{part-airlake-*,_cleared-airlake-*,_SUCCESS,_temporary,.spark-staging-*,_pending,_pending.json,_last_id.json}"


class Folder:
    """Wraps the Hadoop filesystem operations that Spark's readers and writers do not expose."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at().getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or the named entry in it, exists."""
        return self._fs.exists(self._at(name))

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, as Spark's file sources report it."""
        return self._fs.makeQualified(self._at()).toString()

    def names(self) -> Iterator[str]:
        """Lazily yield the entry names, or nothing if the folder does not exist."""
        if self.exists():
            entries = self._fs.listStatusIterator(self._at())
            while entries.hasNext():
                yield entries.next().getPath().getName()

    def require_replaceable(self, name: str = "") -> None:
        """Recursively check that the folder, or the named subfolder, is safe to overwrite.

        Raises `FileExistsError` for anything other than `MARKED` files, job metadata and partition folders.
        """
        if not self.exists(name):
            return
        entries = self._fs.listStatus(self._at(name))
        managed_filter = getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(
            _OWN_ENTRIES
        )
        if len(entries) == len(self._fs.listStatus(self._at(name), managed_filter)):
            return
        for entry in entries:
            if managed_filter.accept(entry.getPath()):
                continue
            entry_path = f"{name}/{entry.getPath().getName()}".lstrip("/")
            if not (entry.isDirectory() and "=" in entry.getPath().getName()):
                raise FileExistsError(
                    f"will not replace {self.path}: it holds {entry_path}, which no job wrote"
                )
            self.require_replaceable(entry_path)

    def create(self, name: str = "") -> None:
        """Create the folder, or the named subfolder, if it does not exist."""
        self._fs.mkdirs(self._at(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry within this folder."""
        if not self._fs.rename(self._at(name), self._at(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def write_note(self, name: str, value: Any) -> None:
        """Write a small JSON metadata file. Its name starts with `_`, so Spark's readers ignore it."""
        stream = self._fs.create(self._at(f"_{name}.json"), True)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()

    def read_note(self, name: str) -> Any:
        """Read a JSON metadata file. Return None if it is missing or partially written."""
        if not self.exists(f"_{name}.json"):
            return None
        stream = self._fs.open(self._at(f"_{name}.json"))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()


def resolve_task_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem and path for use in Python tasks: a shared mount, HDFS, S3 or GCS."""
    if "://" in path and not path.startswith("file:"):
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), os.path.abspath(re.sub("^file:/*", "/", path))


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="airlake-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path under the shared folder."""
    return f"{shared_folder(spark)}/airlake/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write rows to a new Parquet folder and read them back.

    This evaluates them once, truncates their lineage in a way that survives executor loss, and gives Spark
    accurate size statistics for choosing a join strategy.
    """
    spark = rows.sparkSession
    path = path or new_folder_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class ObservedMetrics:
    """Small named aggregates collected while a DataFrame is written, without an extra pass over the data."""

    def __init__(self, **metrics: Column):
        self._figures = [metric.alias(name) for name, metric in metrics.items()]
        self._observation = Observation()

    def watch(self, rows: DataFrame) -> DataFrame:
        """Attach the metrics to `rows`. Call this after the last shuffle so retried tasks are not double-counted."""
        return (
            rows.observe(self._observation, *self._figures) if self._figures else rows
        )

    def values(self) -> dict[str, Any]:
        """Return the metric values by name, once the observed DataFrame has been written."""
        return self._observation.get if self._figures else {}


class Staging(Folder):
    """A context manager that creates a temporary staging folder and deletes it on exit.

    Apart from Spark overwriting a job's previous output, this is the only place where anything is deleted.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None):
        super().__init__(
            spark,
            (
                f"{parent}/staging-{uuid.uuid4().hex}"
                if parent
                else new_folder_path(spark, "staging")
            ),
        )
        # Set while the folder holds the only copy of some rows, so that it is not deleted after an error.
        self.irreplaceable = False

    def __enter__(self) -> "Staging":
        self.create()
        return self

    def __exit__(self, *_) -> None:
        if not self.irreplaceable:
            self._fs.delete(self._at(), True)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize rows in the staging folder. The result is valid until the `with` block exits."""
        return materialize(rows, f"{self.path}/{uuid.uuid4().hex}")

    def keep_with(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like `keep`, but also return the `ObservedMetrics` values collected during the write."""
        observed_metrics = ObservedMetrics(**metrics)
        return self.keep(observed_metrics.watch(rows)), observed_metrics.values()
