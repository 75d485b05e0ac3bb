"""Build word shingle sets and sort each by a global ordering, rarest shingles first.

A corpus has about as many shingles as words, too many to shuffle as individual rows. They are packed instead into
one row per batch and bucket. Each bucket counts the sets containing each of its shingles and emits the shingles
found in more than one. Unique shingles always sort first and cannot match, so only their count matters. Most
documents are pruned at this stage.

Two kinds of hot keys would skew the buckets: shingles that occur in many sets, and sets shared by many documents.
A first pass finds the most frequent of each. Hot shingles are salted by set and ranked by their first-pass counts,
and each hot set is emitted by one representative document. Any consistent ordering yields the same similar pairs,
so this does not affect the results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.llm.frames import select_id_and_text, doc_id_sort_key, row_key
from airlake.llm.hashing import hash_ngrams, hash_words
from airlake.llm.ragged import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    run_starts,
    rebatch_by_text_size,
    to_utf8_bytes,
)
from airlake.session import get_shuffle_partitions
from airlake.sources.folders import Staging

SET_KEY = ["digest", "size"]

# At 16 bytes per key, this limits each of the two broadcast tables to 8 MB.
MAX_HOT_KEYS = 500_000

# Run metadata for a packed row: each set's key and the number of its shingles in that row.
_RUN_DTYPE = np.dtype([("digest", "<i8"), ("size", "<i4"), ("length", "<i4")])
_PACKED_BUCKET_SCHEMA = "bucket BIGINT, runs BINARY, shingles BINARY"
_MIN_PARTIAL_COUNT = 4
_HASH_BITS = 56


@dataclass(frozen=True)
class ShingleConfig:
    """Shingling and partitioning settings. Only `n_words` affects the results.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than `n_words` words has one shingle,
    and a text with no words has none. Shingles are compared by 56 bits of their hash, and sets by their size and
    a 64-bit digest.
    """

    n_words: int
    shingles_per_bucket: int = 1_500_000
    hot_count: int = 1_000

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of each text's distinct shingle hashes, plus each text's set digest and set size."""
        tokenized = (text.lower().split() for text in to_utf8_bytes(texts))
        padded = (
            words + [b""] * (self.n_words - len(words)) if words else words
            for words in tokenized
        )
        hashes, counts = hash_ngrams(*hash_words(padded), self.n_words)
        for text_hashes in np.split(hashes, lengths_to_offsets(counts)[1:-1]):
            text_hashes.sort()
        text_ids = segment_ids(counts)
        distinct_idx = run_starts(hashes, text_ids)
        hashes = hashes[distinct_idx].view(np.int64)
        sizes = np.bincount(text_ids[distinct_idx], minlength=len(counts))
        return (
            hashes,
            np.diff(lengths_to_offsets(hashes)[lengths_to_offsets(sizes)]),
            sizes,
        )


def build_set_tables(
    docs: DataFrame, config: ShingleConfig, staging: Staging
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build the membership, set and shingle count tables in a single scan of the corpus.

    Membership: each row's `doc_id`, `row_key` and `SET_KEY`.
    Sets: each distinct non-empty set, with a unique `set_id`, its `n_copies` and smallest document id, `first_id`.
    Shingle counts: a `count` for each shingle `key`, summed over the batches in which it was frequent.
    """

    def summarize_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            hashes, digests, sizes = config.sets(batch["text"])
            keys, counts = np.unique(
                hashes[np.repeat(_first_occurrence_mask(digests, sizes), sizes)],
                return_counts=True,
            )
            partial_counts = pa.StructArray.from_arrays(
                [keys, counts], ["key", "count"]
            ).filter(counts >= _MIN_PARTIAL_COUNT)
            list_lengths = np.pad([len(partial_counts)], (0, len(batch) - 1))
            summary_columns = {
                "digest": digests,
                "size": sizes,
                "tallies": to_list_array(partial_counts, list_lengths),
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "row_key": batch["row_key"],
                    **summary_columns,
                }
            )

    schema = (
        "doc_id BIGINT, row_key STRUCT<id BIGINT, text_hash BIGINT>, digest BIGINT, size BIGINT, "
        "tallies ARRAY<STRUCT<key BIGINT, count BIGINT>>"
    )
    summaries = staging.keep(
        select_id_and_text(docs)
        .withColumn("row_key", row_key())
        .mapInArrow(summarize_sets, schema)
    )
    by_set = summaries.filter("size > 0").groupBy(SET_KEY)
    sets = by_set.agg(F.count("*").alias("n_copies"), F.min("doc_id").alias("first_id"))
    shingle_counts = (
        summaries.select(F.inline("tallies"))
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )
    return (
        summaries.drop("tallies"),
        staging.keep(sets.withColumn("set_id", F.monotonically_increasing_id())),
        shingle_counts,
    )


def find_shared_shingles(
    docs: DataFrame,
    sets: DataFrame,
    shingle_counts: DataFrame,
    config: ShingleConfig,
    min_shared_ratio: Fraction,
) -> DataFrame:
    """Return the sets in which at least `min_shared_ratio` of the shingles also occur in other sets.

    Each row has `SET_KEY` and the shared shingles as `tokens`. A token packs the shingle's log frequency into the
    high bits and its hash into the low bits. `tokens` is sorted in ascending order, so rare shingles come first.
    """
    spark = docs.sparkSession
    n_shingles = sets.agg(F.sum("size")).first()[0] or 0
    n_buckets = max(
        math.ceil(n_shingles / config.shingles_per_bucket),
        get_shuffle_partitions(spark),
    )
    by_digest = sets.withColumnRenamed("first_id", "doc_id").groupBy(
        F.col("digest").alias("key")
    )
    by_digest = by_digest.agg(
        F.sum("n_copies").alias("count"),
        F.min(doc_id_sort_key()).alias("value"),
        F.count("*").alias("n"),
    )
    hot_sets = spark.sparkContext.broadcast(
        _collect_hot_keys(by_digest.filter("n = 1"), config)
    )
    hot_shingles = spark.sparkContext.broadcast(
        _collect_hot_keys(shingle_counts.withColumn("value", F.col("count")), config)
    )

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            hashes, digests, sizes = config.sets(batch["text"])
            hot_idx, representative_ids = _lookup_keys(hot_sets.value, digests)
            emit_mask = np.ones(len(batch), bool)
            emit_mask[hot_idx] = batch["id"].to_numpy()[hot_idx] == representative_ids
            emit_mask[emit_mask] = _first_occurrence_mask(
                digests[emit_mask], sizes[emit_mask]
            )
            hashes = hashes[np.repeat(emit_mask, sizes)]
            digests = digests[emit_mask]
            sizes = sizes[emit_mask]
            set_ids = segment_ids(sizes)
            partition_keys = hashes.copy()
            hot_idx, _ = _lookup_keys(hot_shingles.value, hashes)
            partition_keys[hot_idx] = digests[set_ids[hot_idx]]
            yield _pack_buckets(
                hashes, partition_keys % n_buckets, set_ids, digests, sizes
            )

    def encode_shared_shingles(packed_rows: pa.Table) -> pa.Table:
        runs, hashes = _unpack_buckets(packed_rows)
        is_first = _first_occurrence_mask(runs["digest"], runs["size"])
        runs, hashes = runs[is_first], hashes[np.repeat(is_first, runs["length"])]
        shared_idx, frequency = _find_shared_hashes(hashes, hot_shingles.value)
        log_frequency = np.minimum(np.log2(frequency) * 4, 127).astype(np.int64)
        tokens = (
            log_frequency << _HASH_BITS | hashes[shared_idx] & (1 << _HASH_BITS) - 1
        )
        set_ids = np.searchsorted(np.cumsum(runs["length"]), shared_idx, "right")
        return pa.table(
            _pack_buckets(
                tokens,
                runs["digest"][set_ids] % n_buckets,
                set_ids,
                runs["digest"],
                runs["size"],
            )
        )

    def build_candidate_sets(packed_rows: pa.Table) -> pa.Table:
        runs, tokens = _unpack_buckets(packed_rows)
        set_ids, first_idx = _factorise_sets(runs["digest"], runs["size"])
        digests = runs["digest"][first_idx]
        sizes = runs["size"][first_idx].astype(np.int64)
        n_shared = np.bincount(set_ids, runs["length"]).astype(np.int64)
        is_candidate = (
            n_shared * min_shared_ratio.denominator
            >= sizes * min_shared_ratio.numerator
        )
        run_mask = is_candidate[set_ids]
        tokens = tokens[np.repeat(run_mask, runs["length"])]
        set_ids = np.repeat(set_ids[run_mask], runs["length"][run_mask])
        sorted_tokens = to_list_array(
            tokens[np.lexsort((tokens, set_ids))], n_shared[is_candidate]
        )
        return pa.table(
            {
                "digest": digests[is_candidate],
                "size": sizes[is_candidate],
                "tokens": sorted_tokens,
            }
        )

    packed_shingles = (
        select_id_and_text(docs)
        .select(doc_id_sort_key().alias("id"), "text")
        .mapInArrow(partition_shingles, _PACKED_BUCKET_SCHEMA)
    )
    shared_tokens = packed_shingles.groupBy("bucket").applyInArrow(
        encode_shared_shingles, _PACKED_BUCKET_SCHEMA
    )
    return shared_tokens.groupBy("bucket").applyInArrow(
        build_candidate_sets, "digest BIGINT, size BIGINT, tokens ARRAY<BIGINT>"
    )


def _collect_hot_keys(
    key_counts: DataFrame, config: ShingleConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the top hot keys by `count` and their values, sorted by `key`. Other keys get no skew handling."""
    hot_keys = (
        key_counts.filter(F.col("count") >= config.hot_count)
        .orderBy(F.desc("count"), "key")
        .limit(MAX_HOT_KEYS)
    )
    table = hot_keys.select("key", "value").toArrow().sort_by("key")
    return table["key"].to_numpy(), table["value"].to_numpy()


def _lookup_keys(
    table: tuple[np.ndarray, np.ndarray], query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `query_keys` found in the sorted lookup table, and their values."""
    keys, values = table
    positions = np.searchsorted(keys, query_keys)
    found_idx = np.flatnonzero(
        (positions < len(keys)) & (np.append(keys, 0)[positions] == query_keys)
    )
    return found_idx, values[positions[found_idx]]


def _find_shared_hashes(
    hashes: np.ndarray, hot_shingles: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and frequencies of the hashes that are repeated or listed in `hot_shingles`."""
    order = np.argsort(hashes)
    starts = run_starts(hashes[order])
    run_lengths = np.diff(starts, append=len(hashes)).astype(np.int32)
    counts = run_lengths.astype(np.float32)
    hot_idx, hot_counts = _lookup_keys(hot_shingles, hashes[order[starts]])
    counts[hot_idx] = hot_counts
    frequency = np.empty(len(hashes), np.float32)
    frequency[order] = np.repeat(counts, run_lengths)
    shared_idx = np.flatnonzero(frequency > 1)
    return shared_idx, frequency[shared_idx].astype(np.float64)


def _factorise_sets(
    digests: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a dense id for each row, shared by equal sets, and the index of the first row with each id."""
    order = np.lexsort((sizes, digests))
    starts = run_starts(digests[order], sizes[order])
    set_ids = np.empty(len(order), np.int64)
    set_ids[order] = segment_ids(np.diff(starts, append=len(order)))
    return set_ids, order[starts]


def _first_occurrence_mask(digests: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    is_first = np.zeros(len(digests), bool)
    is_first[_factorise_sets(digests, sizes)[1]] = True
    return is_first


def _pack_buckets(
    values: np.ndarray,
    buckets: np.ndarray,
    set_ids: np.ndarray,
    digests: np.ndarray,
    sizes: np.ndarray,
) -> pa.RecordBatch:
    """Pack `values` into one row per bucket. The values must already be grouped by set."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    values = values[order]
    buckets = buckets[order]
    set_ids = set_ids[order]
    starts = run_starts(buckets, set_ids)
    runs = np.zeros(len(starts), _RUN_DTYPE)
    runs["digest"], runs["size"] = digests[set_ids[starts]], sizes[set_ids[starts]]
    runs["length"] = np.diff(starts, append=len(values))
    first_runs = run_starts(buckets[starts])
    return pa.record_batch(
        {
            "bucket": buckets[starts[first_runs]],
            "runs": to_binary_array(runs, np.append(first_runs, len(runs))),
            "shingles": to_binary_array(
                values, np.append(starts[first_runs], len(values))
            ),
        }
    )


def _unpack_buckets(packed_rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    runs, values = (
        flatten_bytes(packed_rows[column].combine_chunks())[0]
        for column in ("runs", "shingles")
    )
    return runs.view(_RUN_DTYPE), values.view(np.int64)
