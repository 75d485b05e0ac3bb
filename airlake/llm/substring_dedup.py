"""Substring deduplication across a corpus using content-defined chunking.

A rolling gear hash is computed over the UTF-8 bytes of each text, and a chunk ends wherever the hash is a strict
local minimum within `radius` bytes. Boundaries therefore depend only on nearby bytes: a passage is chunked the same
way at any position, and an insertion affects only the chunks it touches. Compared with a bitmask test, this keeps
chunk sizes close to their mean of 2 * `radius` + 1, so little of a short passage is missed at either end. Regions
with no local minimum, such as a single repeated word, are split at a fixed maximum chunk size.

Chunks are then deduplicated by digest, keeping the first occurrence by `doc_id` and position. Later occurrences are
removed only if they form a long enough run, so common phrases and accidental 64-bit digest collisions are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from airlake.llm.frames import select_id_and_text, row_key, workspace
from airlake.llm.hashing import GOLDEN_GAMMA, mix
from airlake.llm.ragged import (
    flatten_bytes,
    flatten_lists,
    to_list_array,
    segment_ids,
    concat_ranges,
    run_starts,
    rebatch_by_text_size,
    to_utf8_bytes,
)
from airlake.sources.folders import Staging, materialize

# One pseudorandom value per byte value. The hash is 16 bits wide, so it depends only on the last 16 bytes.
GEAR = (mix(np.arange(1, 257, dtype=np.uint64) * GOLDEN_GAMMA) >> 48).astype(np.uint16)
GEAR_WINDOW = 16

_ROW_KEY_DDL = "row_key STRUCT<id BIGINT, text_hash BIGINT>"
_SPANS_TYPE = "ARRAY<STRUCT<start INT, end INT>>"
_WHITESPACE = b" \t\n\v\f\r"
_MAX_WORD_BYTES = 32
_MAX_CHUNK_RADII = 6


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute `hash = (hash << 1) + GEAR[byte]` at every byte, vectorized by doubling the window."""
    hashes, width = GEAR[data], 1
    while width < GEAR_WINDOW:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes


def find_chunk_ends(data: np.ndarray, offsets: np.ndarray, radius: int) -> np.ndarray:
    """Return the chunk end offsets for concatenated texts. Each text is chunked independently of adjacent texts."""
    hashes = gear_hashes(data)
    window_min, width = np.pad(hashes, radius), 1
    while width < radius:
        step = min(width, radius - width)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        width = width + step
    is_boundary = np.insert(
        hashes < np.minimum(window_min[: len(data)], window_min[radius + 1 :]), 0, False
    )
    edge_positions = concat_ranges(
        offsets - radius, np.full(len(offsets), 2 * radius + GEAR_WINDOW)
    )
    is_boundary[np.clip(edge_positions, 0, len(data))] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    max_size = _MAX_CHUNK_RADII * radius
    n_forced = (np.diff(boundaries) - 1) // max_size
    is_boundary[
        np.repeat(boundaries[:-1], n_forced)
        + max_size * concat_ranges(np.ones_like(n_forced), n_forced)
    ] = True
    return np.flatnonzero(is_boundary)[1:]


@dataclass(frozen=True)
class PassageDeduplicator:
    """Removes runs of duplicate chunks spanning at least `min_bytes`. The defaults detect 50-word passages."""

    radius: int = 16
    min_bytes: int = 150

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, the deduplicated `text` and duplication metrics for each (`doc_id`, `text`) row.

        `removed_spans` are byte ranges of the input, trimmed to whole words, and `removed_bytes` is their total length.
        `repeated_bytes` also counts first occurrences of repeated passages, and `has_repeat` is true if it is nonzero.

        Null and empty texts pass through unchanged. Null ids sort last. Rows that share an id are treated as
        versions of one document and are not deduplicated against each other. Texts are never truncated, other
        columns are ignored, and empty input produces empty output.
        """
        texts = select_id_and_text(docs).withColumn("row_key", row_key())
        with workspace(docs.sparkSession) as staging:
            spans = materialize(self._spans(texts, staging))
        schema = f"doc_id BIGINT, text STRING, repeated_bytes BIGINT, removed_bytes BIGINT, removed_spans {_SPANS_TYPE}"
        cleaned = texts.join(spans, "row_key", "left").mapInArrow(_remove_spans, schema)
        return cleaned.withColumn("has_repeat", F.col("repeated_bytes") > 0)

    def _spans(self, texts: DataFrame, staging: Staging) -> DataFrame:
        """Return `repeated_bytes` and the duplicate `spans` to remove for each `row_key` with a repeated passage."""
        schema = (
            f"{_ROW_KEY_DDL}, digests ARRAY<BIGINT>, ends ARRAY<INT>, echoes ARRAY<INT>"
        )
        chunked = texts.select("row_key", "text").mapInArrow(self._chunk, schema)
        chunked = staging.keep(
            chunked.withColumn("row_no", F.monotonically_increasing_id())
        )
        chunks = chunked.select(
            "row_no", "row_key.id", F.posexplode("digests").alias("chunk", "digest")
        )

        id_ranges = chunks.groupBy("digest").agg(
            F.min("id").alias("first_id"), F.max("id").alias("last_id")
        )
        shared_digests = staging.keep(
            id_ranges.filter("first_id < last_id").drop("last_id")
        )
        by_row = chunks.drop("id").join(shared_digests, "digest").groupBy("row_no")
        matches = by_row.agg(
            F.collect_list(F.struct("chunk", "first_id")).alias("marks")
        )
        joined = (
            chunked.drop("digests")
            .join(matches, "row_no", "left")
            .filter("marks IS NOT NULL OR size(echoes) > 0")
        )
        candidates = joined.withColumn(
            "marks", F.coalesce("marks", F.array())
        ).selectExpr(
            "row_key",
            "ends",
            "echoes",
            "marks.chunk AS shared",
            "marks.first_id AS first_ids",
        )
        spans = candidates.mapInArrow(
            self._find_runs,
            f"{_ROW_KEY_DDL}, repeated_bytes BIGINT, spans {_SPANS_TYPE}",
        )
        return spans.distinct()

    def _chunk(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each text's chunk `digests`, `ends` and `echoes` (indices of chunks already seen in that text)."""
        for batch in rebatch_by_text_size(batches):
            data, offsets = flatten_bytes(batch["text"])
            ends, raw = find_chunk_ends(data, offsets, self.radius), data.tobytes()
            digests = np.array(
                [xxh3_64_intdigest(raw[a:b]) for a, b in pairwise([0, *ends.tolist()])],
                np.uint64,
            )
            row_offsets = np.searchsorted(ends, offsets, "right")
            counts = np.diff(row_offsets)
            row_idx = segment_ids(counts)
            order = np.argsort(digests, kind="stable")
            repeats = np.sort(
                np.delete(order, run_starts(digests[order], row_idx[order]))
            )
            n_repeats = np.bincount(row_idx[repeats], minlength=len(batch))
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "digests": to_list_array(digests.view(np.int64), counts),
                    "ends": to_list_array(
                        (ends - offsets[row_idx]).astype(np.int32), counts
                    ),
                    "echoes": to_list_array(
                        (repeats - row_offsets[row_idx[repeats]]).astype(np.int32),
                        n_repeats,
                    ),
                }
            )

    def _find_runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, counts = flatten_lists(batch["ends"])
            row_idx = segment_ids(counts)
            row_offsets = np.cumsum(counts) - counts
            starts = np.roll(ends, 1)
            starts[row_offsets] = 0

            (shared, n_shared), (repeats, n_repeats) = flatten_lists(
                batch["shared"]
            ), flatten_lists(batch["echoes"])
            shared = shared + np.repeat(row_offsets, n_shared)
            doc_ids = np.repeat(batch["row_key"].field("id").to_numpy(), n_shared)
            duplicates = np.union1d(
                shared[flatten_lists(batch["first_ids"])[0] < doc_ids],
                repeats + np.repeat(row_offsets, n_repeats),
            )

            first, last = self._long_runs(
                np.union1d(shared, duplicates), row_idx, starts, ends
            )
            repeated_bytes = np.bincount(
                row_idx[first], ends[last] - starts[first], len(batch)
            ).astype(np.int64)
            first, last = self._long_runs(duplicates, row_idx, starts, ends)
            spans = pa.StructArray.from_arrays(
                [starts[first], ends[last]], ["start", "end"]
            )
            spans = to_list_array(
                spans, np.bincount(row_idx[first], minlength=len(batch))
            )
            result = pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "repeated_bytes": repeated_bytes,
                    "spans": spans,
                }
            )
            yield result.filter(repeated_bytes > 0)

    def _long_runs(
        self,
        chunks: np.ndarray,
        row_idx: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last chunk of each consecutive run of at least `min_bytes`. `chunks` must be sorted."""
        run_offsets = run_starts(chunks - np.arange(len(chunks)), row_idx[chunks])
        first = chunks[run_offsets]
        last = chunks[np.append(run_offsets, len(chunks))[1:] - 1]
        is_long_enough = ends[last] - starts[first] >= self.min_bytes
        return first[is_long_enough], last[is_long_enough]


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        texts, removed = to_utf8_bytes(batch["text"]), []
        for row, spans in enumerate(batch["spans"].to_pylist()):
            text = texts[row]
            trimmed = (
                (
                    _snap_to_word_boundary(text, span["start"], 1),
                    _snap_to_word_boundary(text, span["end"], -1),
                )
                for span in spans or ()
            )
            removed.append([(start, end) for start, end in trimmed if start < end])
            boundaries = [
                0,
                *(boundary for span in removed[-1] for boundary in span),
                len(text),
            ]
            texts[row] = b"".join(
                text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.array(
                    texts, pa.binary(), mask=np.asarray(batch["text"].is_null())
                ).view(pa.string()),
                "repeated_bytes": batch["repeated_bytes"].fill_null(0),
                "removed_bytes": [
                    sum(end - start for start, end in spans) for spans in removed
                ],
                "removed_spans": pa.array(removed, batch["spans"].type),
            }
        )


def _snap_to_word_boundary(text: bytes, offset: int, step: int) -> int:
    """Return the nearest word start in the direction of `step`, or a UTF-8 character start for unspaced text."""
    candidates = range(
        offset, min(max(offset + step * _MAX_WORD_BYTES, -1), len(text) + 1), step
    )
    word_starts = (
        pos
        for pos in candidates
        if pos in (0, len(text)) or text[pos - 1] in _WHITESPACE
    )
    character_starts = (pos for pos in candidates if text[pos] & 0xC0 != 0x80)
    word_start = next(word_starts, None)
    return next(character_starts, offset) if word_start is None else word_start
