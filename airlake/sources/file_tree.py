"""Distributed listing, reading and writing of a raw zone stored as a file tree.

Spark's built-in file sources skip empty files and names that start with `_` or `.`, both of which can occur in a
raw zone. Instead, tasks list the tree breadth-first, and separate tasks read the listed files.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import reduce
from itertools import groupby
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.sources.folders import (
    Folder,
    Staging,
    materialize,
    resolve_task_filesystem,
)
from airlake.sources.tables import Table, empty_dataframe

_LISTING_SCHEMA = "path STRING, n_bytes BIGINT"
_FILES_PER_TASK = 2_000
_MAX_FILES_PER_TASK = 50_000
_TASKS_PER_CORE = 4
_BYTES_PER_BATCH = 16 << 20
_MAX_NAME_BYTES = 255


class FileTree:
    """All files under a root folder, recursively, identified by relative `path`. A missing root is treated as empty."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._root = self.folder.qualified()

    def listing(self) -> DataFrame:
        """Return a snapshot of the `path` and `n_bytes` of every file."""
        with Staging(self.spark) as staging:
            return materialize(self.list_into(staging))

    def list_into(self, staging: Staging) -> DataFrame:
        """Like `listing`, but the result is only valid until `staging` is cleaned up."""
        root = self._root

        def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, base_path = resolve_task_filesystem(root)
            for folder in (
                folder for batch in batches for folder in batch["path"].to_pylist()
            ):
                entries = filesystem.get_file_info(
                    fs.FileSelector(f"{base_path}/{folder}".rstrip("/"))
                )
                if entries := [
                    entry
                    for entry in entries
                    if entry.type in (fs.FileType.File, fs.FileType.Directory)
                ]:
                    paths = [entry.path[len(base_path) + 1 :] for entry in entries]
                    sizes = pa.array(
                        [entry.size if entry.is_file else None for entry in entries],
                        pa.int64(),
                    )
                    yield pa.record_batch({"path": paths, "n_bytes": sizes})

        level_dfs = [empty_dataframe(self.spark, _LISTING_SCHEMA)]
        n_files = 0
        folders_df = self.spark.range(1).select(F.lit("").alias("path"))
        n_folders = int(self.folder.exists())
        while n_folders:
            partitioned_df = folders_df.repartition(
                min(n_folders, self._enough_tasks())
            )
            aggs = {
                "files": F.count("n_bytes"),
                "folders": F.count_if(F.isnull("n_bytes")),
            }
            entries_df, metrics = staging.keep_with(
                partitioned_df.mapInArrow(list_folders, _LISTING_SCHEMA), **aggs
            )
            level_dfs.append(entries_df.dropna())
            folders_df = entries_df.filter("n_bytes IS NULL")
            n_folders = metrics["folders"]
            n_files = n_files + metrics["files"]
        return self._in_path_order(reduce(DataFrame.union, level_dfs), "path", n_files)

    def _enough_tasks(self) -> int:
        return _TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism

    def _in_path_order(
        self, files_df: DataFrame, path_col: str, n_files: int
    ) -> DataFrame:
        """Range-partition and sort by path, so each task touches few folders and large folders span several tasks."""
        n_tasks = max(
            min(n_files // _FILES_PER_TASK, self._enough_tasks()),
            n_files // _MAX_FILES_PER_TASK + 1,
        )
        return files_df.repartitionByRange(n_tasks, path_col).sortWithinPartitions(
            path_col
        )

    def contents(self, listing_df: DataFrame) -> DataFrame:
        """Read the listed files as `path` and binary `content`. Accepts a streaming DataFrame."""
        root = self._root

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, base_path = resolve_task_filesystem(root)
            for batch in batches:
                contents, n_bytes = [], 0
                for end, path in enumerate(batch["path"].to_pylist(), 1):
                    with _open(filesystem, f"{base_path}/{path}", "rb") as file:
                        contents.append(file.read())
                    n_bytes += len(contents[-1])
                    if n_bytes >= _BYTES_PER_BATCH or end == len(batch):
                        yield pa.record_batch(
                            {
                                "path": batch["path"][end - len(contents) : end],
                                "content": contents,
                            }
                        )
                        contents, n_bytes = [], 0

        return listing_df.mapInArrow(read_files, "path STRING, content BINARY")

    def restore(self, files_df: DataFrame) -> DataFrame:
        """Write each row (`file_path`, `content`) as a file, and return the rejected `file_path`s.

        A path is rejected if it could escape the root, is not a valid file path, or is a parent folder of another
        path. Files are moved to their final path only once fully written, and existing files are never overwritten.
        """
        parts = F.split("file_path", "/")
        is_unsafe = F.exists(
            parts,
            lambda part: part.isin("", ".", "..")
            | (F.octet_length(part) > _MAX_NAME_BYTES),
        )
        parents_df = files_df.select(
            F.slice(parts, 1, F.array_size(parts) - 1).alias("parts")
        ).distinct()
        ancestor_paths = F.transform(
            "parts", lambda _, depth: F.array_join(F.slice("parts", 1, depth + 1), "/")
        )
        folders_df = parents_df.select(
            F.explode(ancestor_paths).alias("file_path")
        ).distinct()
        malformed_df = files_df.filter(
            is_unsafe | F.contains("file_path", F.lit("\0"))
        ).select("file_path")
        rejected_df = materialize(
            files_df.select("file_path")
            .join(folders_df, "file_path")
            .union(malformed_df)
            .distinct()
        )

        root = self._root
        with Staging(self.spark, self.folder.path) as staging:
            staging_path = staging.qualified()

            def write_files(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                filesystem, base_path = resolve_task_filesystem(root)
                temp_folder = f"{resolve_task_filesystem(staging_path)[1]}/{TaskContext.get().taskAttemptId()}"
                rows = (
                    (*f"{base_path}/{path}".rsplit("/", 1), content.as_buffer())
                    for batch in batches
                    for path, content in zip(
                        batch["file_path"].to_pylist(), batch["content"]
                    )
                )
                for folder, folder_rows in groupby(rows, lambda row: row[0]):
                    _write_missing_files(
                        filesystem,
                        folder,
                        (row[1:] for row in folder_rows),
                        temp_folder,
                    )
                yield from ()

            accepted_df = files_df.join(rejected_df, "file_path", "left_anti").select(
                "file_path", "content"
            )
            partitioned_df = self._in_path_order(
                accepted_df, "file_path", files_df.count()
            )
            partitioned_df.mapInArrow(write_files, "file_path STRING").write.format(
                "noop"
            ).mode("append").save()
        return rejected_df


def _open(filesystem: fs.FileSystem, path: str, mode: str) -> BinaryIO:
    # Setting up an Arrow stream takes longer than reading or writing a small local file.
    if isinstance(filesystem, fs.LocalFileSystem):
        return open(path, mode)
    return (
        filesystem.open_input_stream if mode == "rb" else filesystem.open_output_stream
    )(path, compression=None)


def _is_absent(filesystem: fs.FileSystem, path: str) -> bool:
    return filesystem.get_file_info(path).type == fs.FileType.NotFound


def _write_missing_files(
    filesystem: fs.FileSystem,
    folder: str,
    files: Iterable[tuple[str, pa.Buffer]],
    temp_folder: str,
) -> None:
    """Write the (name, content) files that are missing from `folder`, staging them in `temp_folder` first.

    A mounted filesystem serializes moves between folders across all tasks, so a new folder is moved in one operation.
    """
    is_new_folder = _is_absent(filesystem, folder)
    staged_names = set()
    filesystem.create_dir(temp_folder)
    for name, content in files:
        if name not in staged_names and (
            is_new_folder or _is_absent(filesystem, f"{folder}/{name}")
        ):
            with _open(filesystem, f"{temp_folder}/{name}", "wb") as file:
                file.write(content)
            staged_names.add(name)
    if isinstance(filesystem, fs.LocalFileSystem) and _is_absent(filesystem, folder):
        # The move fails if a concurrent task has already written files to the destination.
        with suppress(OSError):
            filesystem.create_dir(folder.rpartition("/")[0])
            filesystem.move(temp_folder, folder)
            return
    filesystem.create_dir(folder)
    for name in sorted(staged_names):
        if _is_absent(filesystem, f"{folder}/{name}"):
            filesystem.move(f"{temp_folder}/{name}", f"{folder}/{name}")


class TreeWatcher:
    """Exposes a `FileTree` as a stream by tracking discovered files in a table at `path`."""

    def __init__(self, tree: FileTree, path: str):
        self.tree = tree
        self._seen = Table(tree.spark, path, _LISTING_SCHEMA)

    def look(self) -> None:
        """Poll for new files and add them to the stream. A partially written file is emitted again once it grows."""
        with Staging(self.tree.spark) as staging:
            new_files_df = self.tree.list_into(staging).join(
                self._seen.read(), ["path", "n_bytes"], "left_anti"
            )
            new_files_df, metrics = staging.keep_with(
                new_files_df, n_files=F.count("*")
            )
            if metrics["n_files"]:
                self._seen.append(
                    new_files_df.repartition(
                        math.ceil(metrics["n_files"] / _FILES_PER_TASK)
                    )
                )

    def stream(self) -> DataFrame:
        """Return a streaming listing of the files discovered by `look`."""
        return self._seen.stream_appends()
