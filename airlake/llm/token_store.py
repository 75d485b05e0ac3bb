"""Sharded binary storage for token ids, with a minimal perfect hash index for constant-time document lookup.

    shards/<number>.bin   Raw little-endian token ids. In filename order, documents are sorted by ascending id.
    index/<part>.mph      `_HEADER_DTYPE`, the partition's perfect hash, and one `RECORD_DTYPE` per key in hash order.
    keys/                 The keys as Parquet, since the index itself does not store them.
    _store.json           The token id dtype and the number of index partitions. Written last.

A key is (`doc_id`, `copy`), where `copy` numbers the rows sharing an id from 0, so a data mix with repeated
documents can be stored. A lookup reads one header, three hash blocks, one record and the payload.

Tasks access the directory through PyArrow (a shared mount, HDFS, S3 or GCS). Files are renamed into place only
when complete, and task retries are idempotent: they write the same bytes to the same paths.
"""

import json
import logging
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airlake.llm.encoding import TextEncoder
from airlake.llm.frames import select_id_and_text, workspace
from airlake.llm.hashing import mix
from airlake.llm.peeling import HASH_BLOCK, FuseLayout, PerfectHash
from airlake.llm.ragged import (
    to_binary_array,
    bounded_slices,
    lengths_to_offsets,
    run_starts,
    rebatch_by_text_size,
)
from airlake.session import get_shuffle_partitions
from airlake.sources.folders import Folder, Staging, resolve_task_filesystem

log = logging.getLogger(__name__)

TOKENS_PER_SHARD = 1 << 28
KEYS_PER_PART = 250_000

RECORD_DTYPE = np.dtype(
    [
        ("fingerprint", "<u4"),
        ("n_tokens", "<u4"),
        ("shard", "<i8"),
        ("offset", "<i8"),
        ("start", "<i8"),
    ]
)

_HEADER_DTYPE = np.dtype([("n_keys", "<i8"), ("seed", "<i8")])
_LOCATION_COLUMNS = ("shard", "offset", "start", "n_tokens")
_KEY_SCHEMA = "doc_id BIGINT, copy BIGINT"
_LOCATION_SCHEMA = (
    f"{_KEY_SCHEMA}, shard BIGINT, offset BIGINT, start BIGINT, n_tokens BIGINT"
)
_SHARDS_PER_TASK = 1_000_000
_TOKENS_PER_READ = 1 << 20


@dataclass(frozen=True)
class TokenStore:
    """Token store reader. Use `get` in a training data loader without Spark, or `fetch` for a DataFrame of keys."""

    path: str
    id_type: str
    n_parts: int

    @classmethod
    def open(cls, path: str) -> "TokenStore":
        """Open the store at `path`. Raises `FileNotFoundError` if it is missing or incomplete."""
        fs, root = resolve_task_filesystem(path)
        with fs.open_input_stream(f"{root}/_store.json") as metadata_file:
            return cls(path, **json.loads(metadata_file.read()))

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the `doc_id` and `copy` of every stored document."""
        return spark.read.schema(_KEY_SCHEMA).parquet(f"{self.path}/keys")

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None for an unknown key (fingerprint false positive rate: 1 in 2**32)."""
        key = pa.record_batch(
            {"doc_id": pa.array([doc_id], pa.int64()), "copy": [copy]}
        )
        locations = self._locate(key, int(self._parts(key)[0]))
        return self._read_ids(locations) if len(locations) else None

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return `shard`, `offset`, `start`, `n_tokens` and `ids` for each (`doc_id`, `copy`) key found in the store.

        `offset` is relative to the shard and `start` to the whole store; both are measured in tokens. `ids` is a
        binary column of little-endian uint32 values, regardless of the dtype stored in the shards.
        """

        def locate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, part_keys in _iter_runs(batches, "part"):
                yield self._locate(part_keys, part)

        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, locations in _iter_runs(batches, "shard"):
                lengths = locations["n_tokens"].to_numpy()
                for row_slice in bounded_slices(lengths, _TOKENS_PER_READ):
                    ids = self._read_ids(locations[row_slice]).astype("<u4")
                    yield locations[row_slice].append_column(
                        "ids",
                        to_binary_array(ids, lengths_to_offsets(lengths[row_slice])),
                    )

        lookup_keys = self._with_part(
            keys.selectExpr("CAST(doc_id AS BIGINT)", "CAST(copy AS BIGINT)").filter(
                "copy >= 0"
            )
        )
        locations = (
            lookup_keys.repartition("part")
            .sortWithinPartitions("part")
            .mapInArrow(locate_keys, _LOCATION_SCHEMA)
        )
        # The rows are small but their payloads are large, so Spark must not coalesce these partitions by size.
        offset_bucket = F.expr(f"offset DIV {_TOKENS_PER_READ}")
        repartitioned = locations.repartition(
            get_shuffle_partitions(keys.sparkSession), "shard", offset_bucket
        )
        return repartitioned.sortWithinPartitions("shard", "offset").mapInArrow(
            read_tokens, f"{_LOCATION_SCHEMA}, ids BINARY"
        )

    def _parts(self, keys: pa.RecordBatch) -> np.ndarray:
        first, second = _encode_keys(keys).view(np.uint64).T
        return (mix(mix(first) + second) % self.n_parts).astype(np.int64)

    def _with_part(self, df: DataFrame) -> DataFrame:
        def add_part_column(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column("part", pa.array(self._parts(batch)))

        return df.mapInArrow(
            add_part_column,
            ", ".join(f"{name} BIGINT" for name in [*df.columns, "part"]),
        )

    def _locate(self, keys: pa.RecordBatch, part: int) -> pa.RecordBatch:
        fs, root = resolve_task_filesystem(self.path)
        with fs.open_input_file(f"{root}/{_part_name(part)}") as file:
            layout = FuseLayout(
                *np.frombuffer(
                    file.read_at(_HEADER_DTYPE.itemsize, 0), _HEADER_DTYPE
                ).item()
            )
            blocks = _FileArray(
                file, _HEADER_DTYPE.itemsize, HASH_BLOCK, PerfectHash.n_blocks(layout)
            )
            keys = keys if layout.n_keys else keys[:0]
            slots, fingerprints = PerfectHash(layout, blocks).locate(_encode_keys(keys))
            records = _FileArray(file, blocks.end, RECORD_DTYPE, layout.n_keys)[slots]
        columns = {"doc_id": keys["doc_id"], "copy": keys["copy"]}
        columns |= {name: records[name].astype(np.int64) for name in _LOCATION_COLUMNS}
        return pa.record_batch(columns).filter(
            pa.array(records["fingerprint"] == fingerprints)
        )

    def _read_ids(self, locations: pa.RecordBatch) -> np.ndarray:
        """Read the concatenated token ids of documents in a single shard, coalescing adjacent reads."""
        fs, root = resolve_task_filesystem(self.path)
        itemsize = np.dtype(self.id_type).itemsize
        offsets = locations["offset"].to_numpy()
        out_offsets = lengths_to_offsets(locations["n_tokens"].to_numpy())
        with fs.open_input_file(
            f"{root}/{_shard_name(locations['shard'][0].as_py())}"
        ) as file:
            read_ranges = pairwise(
                [*run_starts(offsets - out_offsets[:-1]), len(offsets)]
            )
            payload = b"".join(
                file.read_at(
                    (out_offsets[j] - out_offsets[i]) * itemsize, offsets[i] * itemsize
                )
                for i, j in read_ranges
            )
        return np.frombuffer(payload, self.id_type, out_offsets[-1])


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    tokens_per_shard: int = TOKENS_PER_SHARD,
    keys_per_part: int = KEYS_PER_PART,
) -> TokenStore:
    """Tokenize each `text` without truncation, append `end_id`, and write a new store sorted by `doc_id`.

    Null or empty text is stored as just `end_id`. Null ids sort last. Rows that share an id are all stored, ordered
    by text hash. Shards roll over only at document boundaries, so no document is split. Empty input produces an
    empty store. Other columns are ignored. Token ids are uint16 if they all fit, otherwise uint32.
    """
    spark = docs.sparkSession
    folder = Folder(docs.sparkSession, path)
    if any(folder.names()):
        raise FileExistsError(f"{path} is not empty")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    path = folder.qualified()
    id_type = "<u2" if max_token_id < 1 << 16 else "<u4"

    with workspace(spark) as staging:
        locations = staging.keep(
            _write_shards(
                select_id_and_text(docs),
                path,
                tokenizer_json,
                id_type,
                end_id,
                tokens_per_shard,
            )
        )
        entries = staging.keep(_with_start_and_copy(locations, staging))
        n_parts = max(
            math.ceil(entries.count() / keys_per_part),
            2 * get_shuffle_partitions(spark),
        )
        store = TokenStore(path, id_type, n_parts)
        _write_index(store, entries)
        entries.select("doc_id", "copy").write.parquet(f"{path}/keys")
    folder.write_note("store", {"id_type": id_type, "n_parts": n_parts})
    log.info("wrote the token store %s", path)
    return store


def _write_shards(
    docs: DataFrame,
    path: str,
    tokenizer_json: str,
    id_type: str,
    end_id: int,
    tokens_per_shard: int,
) -> DataFrame:
    """Write the shards and return each document's `shard`, `offset`, `place` (index in the shard) and `n_tokens`."""
    # Python workers reuse broadcast values across tasks, so the encoder and its word cache are reused too.
    tokenizer = docs.sparkSession.sparkContext.broadcast({"definition": tokenizer_json})

    def iter_shard_slices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray, pa.RecordBatch]]:
        if "encoder" not in tokenizer.value:
            tokenizer.value["encoder"] = TextEncoder(tokenizer.value["definition"])
        encoder = tokenizer.value["encoder"]
        shard = TaskContext.get().partitionId() * _SHARDS_PER_TASK
        n_tokens = 0
        n_docs = 0
        for batch in rebatch_by_text_size(batches):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            start = 0
            while start < len(batch):
                stop = int(
                    np.searchsorted(
                        offsets[:-1], offsets[start] + tokens_per_shard - n_tokens
                    )
                )
                entries = {
                    "doc_id": batch["doc_id"][start:stop],
                    "shard": np.full(stop - start, shard),
                    "offset": offsets[start:stop] - offsets[start] + n_tokens,
                    "place": np.arange(stop - start) + n_docs,
                    "n_tokens": np.diff(offsets[start : stop + 1]),
                }
                yield shard, ids[offsets[start] : offsets[stop]], pa.record_batch(
                    entries
                )
                n_tokens = n_tokens + offsets[stop] - offsets[start]
                n_docs = n_docs + stop - start
                start = stop
                if n_tokens >= tokens_per_shard:
                    shard, n_tokens, n_docs = shard + 1, 0, 0

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_slices in groupby(iter_shard_slices(batches), itemgetter(0)):
            with _open_atomic_writer(path, _shard_name(shard)) as file:
                for _, ids, entries in shard_slices:
                    file.write(ids.tobytes())
                    yield entries

    # Use the input partition id as the last sort key to avoid skew from heavily duplicated rows.
    sort_keys = (F.asc_nulls_last("doc_id"), "text_hash", "origin")
    keyed_docs = docs.withColumns(
        {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sorted_docs = (
        keyed_docs.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    return sorted_docs.mapInArrow(
        write_partition,
        "doc_id BIGINT, shard BIGINT, offset BIGINT, place BIGINT, n_tokens BIGINT",
    )


def _with_start_and_copy(locations: DataFrame, staging: Staging) -> DataFrame:
    """Add the `start` and `copy` columns. Only per-shard totals go through the single-partition window."""
    shard_totals = locations.groupBy("shard").agg(
        F.count("*").alias("n_docs"), F.sum("n_tokens").alias("size")
    )
    cumulative_window = Window.orderBy("shard")
    shard_offsets = shard_totals.select(
        "shard",
        (F.sum("size").over(cumulative_window) - F.col("size")).alias("tokens_before"),
        (F.sum("n_docs").over(cumulative_window) - F.col("n_docs")).alias(
            "docs_before"
        ),
    )
    ranked = locations.join(staging.keep(shard_offsets), "shard").withColumns(
        {
            "start": F.expr("tokens_before + offset"),
            "rank": F.expr("docs_before + place"),
        }
    )
    by_id = ranked.groupBy(F.col("doc_id").alias("repeated_id"))
    duplicate_ids = by_id.agg(
        F.min("rank").alias("first_rank"), F.count("*").alias("n_rows")
    ).filter("n_rows > 1")
    joined = ranked.join(
        staging.keep(duplicate_ids), F.expr("doc_id <=> repeated_id"), "left"
    )
    return joined.selectExpr(
        "doc_id", "coalesce(rank - first_rank, 0) AS copy", *_LOCATION_COLUMNS
    )


def _write_index(store: TokenStore, entries: DataFrame) -> None:
    def write_part(key: tuple[pa.Scalar], part: pa.Table, _: pa.Table) -> pa.Table:
        keys = _encode_keys(part)
        perfect_hash = PerfectHash.of(keys)
        slots, fingerprints = perfect_hash.locate(keys)
        records = np.zeros(len(part), RECORD_DTYPE)
        records["fingerprint"][slots] = fingerprints
        for name in _LOCATION_COLUMNS:
            records[name][slots] = part[name].to_numpy()
        with _open_atomic_writer(store.path, _part_name(key[0].as_py())) as file:
            for section in (
                np.array((len(part), perfect_hash.layout.seed), _HEADER_DTYPE),
                perfect_hash.blocks,
                records,
            ):
                file.write(section.tobytes())
        return pa.table({"n_keys": [len(part)]})

    # Write a file for empty index partitions too, so that a missing file is always an error.
    all_parts = entries.sparkSession.range(store.n_parts).toDF("part")
    cogrouped = (
        store._with_part(entries).groupBy("part").cogroup(all_parts.groupBy("part"))
    )
    cogrouped.applyInArrow(write_part, "n_keys BIGINT").write.format("noop").mode(
        "append"
    ).save()


@dataclass(frozen=True)
class _FileArray:
    """A file-backed array. Single-key lookups read individual elements; batch lookups read the whole array."""

    file: pa.NativeFile
    start: int
    dtype: np.dtype
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length * self.dtype.itemsize

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        itemsize = self.dtype.itemsize
        if len(indices) > 1:
            return np.frombuffer(
                self.file.read_at(self.length * itemsize, self.start), self.dtype
            )[indices]
        elements = b"".join(
            self.file.read_at(itemsize, self.start + index * itemsize)
            for index in indices.flat
        )
        return np.frombuffer(elements, self.dtype).reshape(indices.shape)


def _encode_keys(keys: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Encode each key as two integers. The low bit of the second distinguishes a null id from 0."""
    is_null_id = np.asarray(keys["doc_id"].is_null())
    return np.stack(
        [
            np.asarray(keys["doc_id"].fill_null(0)),
            2 * np.asarray(keys["copy"]) + is_null_id,
        ],
        axis=1,
    )


def _iter_runs(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        values = batch[column].to_numpy()
        for start, stop in pairwise([*run_starts(values), len(values)]):
            yield int(values[start]), batch[start:stop]


def _shard_name(shard: int) -> str:
    return f"shards/{shard:014d}.bin"


def _part_name(part: int) -> str:
    return f"index/{part:08d}.mph"


@contextmanager
def _open_atomic_writer(path: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a hidden temporary file for writing and rename it to `name` if the block succeeds."""
    fs, root = resolve_task_filesystem(path)
    parent_dir = f"{root}/{name}".rpartition("/")[0]
    fs.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as file:
        yield file
    fs.move(temp_path, f"{root}/{name}")
