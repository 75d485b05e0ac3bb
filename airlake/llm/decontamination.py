"""Detect documents that contain a verbatim, edited or partial copy of a benchmark item.

1. The items' word n-grams serve as *seeds*. A single scan finds their positions in the corpus.
2. Those positions are joined with the items. A passage is a candidate if it contains any seed of an item, however
   frequent, so each document's result is independent of the other documents.
3. Candidates that share enough words with their item are aligned (`alignment`); the score determines which are leaks.

The benchmark is never broadcast. Instead, a fixed-size broadcast bitmap filters out most of the corpus before both joins.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlake.llm.alignment import GAP, MATCH, align, score_bounds
from airlake.llm.frames import (
    select_id_and_text,
    pack_rows_with_key,
    row_key,
    workspace,
)
from airlake.llm.hashing import hash_ngrams, hash_words
from airlake.llm.ragged import (
    bounded_slices,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_text_size,
)
from airlake.sources.folders import materialize

_ROW_KEY_DDL = "row_key STRUCT<id BIGINT, text_hash BIGINT>"
_CELLS_PER_BATCH = 1 << 15
_CANDIDATES_PER_ROW = 1 << 12

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Non-ASCII whitespace and punctuation, followed by kana and CJK ideographs, which are written without spaces.
_UNICODE_SEPARATORS = (
    r"\x85\xa0\xa1\xab\xbb\xbf\u2000-\u206f\u3000-\u303f\uff01-\uff0f\uff1a-\uff1f"
)
_CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
_SEPARATOR_OR_CJK_PATTERN = re.compile(f"[{_UNICODE_SEPARATORS}{_CJK_RANGES}]")


def plain_words(text: str | None) -> list[bytes]:
    """Tokenize text into lowercase words without punctuation. Each kana or ideograph counts as one word."""
    text = (text or "").lower()
    if not text.isascii() and _SEPARATOR_OR_CJK_PATTERN.search(text):
        text = re.sub(f"[{_UNICODE_SEPARATORS}]|([{_CJK_RANGES}])", r" \1 ", text)
    return text.encode().translate(_PUNCTUATION_TO_SPACE).split()


class _BitmapFilter:
    """An 8 MB broadcast bitmap for approximate membership tests against a column of hashes.

    It has no false negatives, and few false positives until it saturates.
    """

    _N_WORDS = 1 << 20

    def __init__(self, rows: DataFrame, hash_col: str):
        word_index = (
            F.shiftright(hash_col, 6).bitwiseAND(self._N_WORDS - 1).alias("word")
        )
        nonzero_words = (
            rows.groupBy(word_index)
            .agg(F.expr(f"bit_or(shiftleft(1L, CAST({hash_col} & 63 AS INT))) AS bits"))
            .toArrow()
        )
        bitmap = np.zeros(self._N_WORDS, np.int64)
        bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        self._bitmap = rows.sparkSession.sparkContext.broadcast(bitmap)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        return (
            self._bitmap.value[hashes >> 6 & self._N_WORDS - 1] >> (hashes & 63) & 1
        ).astype(bool)


@dataclass(frozen=True)
class Decontaminator:
    """Check documents (`doc_id`, `text`) for contamination by a benchmark (`item_id`, `text`).

    An alignment scores +2 per matching word and -1 per substitution, insertion or deletion. It is a leak if it
    reaches `item_share` of an exact copy's score, or the score of `long_match` matching words. A short item requires
    the score of `short_match` words, or an exact copy. Empty items and those shorter than `seed_words` never match.

    N-grams shared by more than `template_items` distinct items are searched and scored like any others. They form an
    item's template if they cover less than `item_share` of it and fewer than twice `long_match` words. A template
    alone is not a leak: for a passage with no other seed, `long_match` is increased by the template's word count.

    One intact seed is enough to detect a leak, regardless of its frequency in the corpus. Items with identical words
    are deduplicated, keeping the smallest id. Null or empty texts are never flagged, and an empty benchmark flags
    nothing. Rows with null or duplicate ids are evaluated individually, texts are not truncated, and other columns
    are ignored. Ties between leaks are broken by smallest `item_id`, then earliest position. Empty input produces
    empty output.
    """

    seed_words: int = 3
    template_items: int = 20
    item_share: float = 0.6
    short_match: int = 8
    long_match: int = 13

    def leaks(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the highest-scoring leak for each document and item.

        Columns: `row_key`, `doc_id`, `item_id`, `alignment_score`, `similarity` (the fraction of an exact copy's
        score), and the passage bounds `first_word` and `end_word`, as zero-based offsets into `plain_words`.
        """
        texts = select_id_and_text(docs).withColumn("row_key", row_key())
        with workspace(docs.sparkSession) as staging:
            items = staging.keep(self._items(benchmark))
            seeds = staging.keep(self._seeds(items))
            hits = staging.keep(self._hits(texts, _BitmapFilter(seeds, "seed")))
            passages = staging.keep(self._passages(hits, seeds))
            alignments = self._align(texts, passages, items)
            leak = F.struct(
                "doc_id",
                "item_id",
                "alignment_score",
                "similarity",
                "first_word",
                "end_word",
            )
            sort_key = F.struct(
                "alignment_score", -F.col("first_word"), -F.col("end_word")
            )
            best_leaks = alignments.groupBy("row_key", "item").agg(
                F.max_by(leak, sort_key).alias("best")
            )
            return materialize(best_leaks.select("row_key", "best.*"))

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `contaminated`, `n_items` and best leak (see `leaks`), with zeros and nulls if clean."""
        leak = F.struct(
            "item_id", "alignment_score", "similarity", "first_word", "end_word"
        )
        sort_key = F.struct(
            -F.col("similarity"), -F.col("alignment_score"), "item_id", "first_word"
        )
        leaks_by_doc = self.leaks(docs, benchmark).groupBy("row_key")
        summary = leaks_by_doc.agg(
            F.count("*").alias("n_items"), F.min_by(leak, sort_key).alias("best")
        )
        joined = (
            select_id_and_text(docs)
            .select("doc_id", row_key().alias("row_key"))
            .join(summary, "row_key", "left")
        )
        labelled = joined.select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            "n_items",
            "best.*",
        )
        return labelled.fillna(0, ["n_items", "alignment_score", "similarity"])

    def drop_contaminated(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop the rows that contain a leak, preserving all input columns."""
        return (
            pack_rows_with_key(docs)
            .join(self.leaks(docs, benchmark), "row_key", "left_anti")
            .select("row.*")
        )

    def _items(self, benchmark: DataFrame) -> DataFrame:
        """Return the deduplicated items with a surrogate key `item`, `item_id`, and hashed `words` and `ngrams`."""

        def tokenize_and_hash(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_size(batches):
                words, lengths = hash_words(map(plain_words, batch["text"].to_pylist()))
                ngrams, counts = hash_ngrams(words, lengths, self.seed_words)
                hash_arrays = [
                    to_list_array(words.view(np.int64), lengths),
                    to_list_array(ngrams.view(np.int64), counts),
                ]
                yield pa.record_batch(
                    [batch["item_id"], *hash_arrays], ["item_id", "words", "ngrams"]
                )

        texts = benchmark.select("item_id", F.col("text").cast("string").alias("text"))
        hashed = texts.mapInArrow(
            tokenize_and_hash,
            f"item_id {texts.dtypes[0][1]}, words ARRAY<BIGINT>, ngrams ARRAY<BIGINT>",
        )
        deduplicated = hashed.groupBy("words", "ngrams").agg(
            F.min("item_id").alias("item_id")
        )
        return deduplicated.withColumn("item", F.monotonically_increasing_id())

    def _seeds(self, items: DataFrame) -> DataFrame:
        """Return one row per `item` and `seed`, with its first and last position and `template` word count (0 if none)."""
        ngrams = items.select(
            "item",
            F.size("words").alias("length"),
            F.posexplode("ngrams").alias("at", "seed"),
        )
        seed_frequencies = ngrams.groupBy("seed").agg(
            F.count_distinct("item").alias("n_items")
        )
        shared_seeds = seed_frequencies.filter(F.col("n_items") > self.template_items)
        covered_position = F.explode(
            F.sequence("at", F.col("at") + self.seed_words - 1)
        ).alias("word")
        shared_words = ngrams.join(shared_seeds, "seed").select(
            "item", "length", covered_position
        )
        shared_word_counts = shared_words.groupBy("item", "length").agg(
            F.count_distinct("word").alias("n_words")
        )
        template_limit = F.least(
            self.item_share * F.col("length"), F.lit(2 * self.long_match)
        )
        templates = shared_word_counts.filter(F.col("n_words") < template_limit).drop(
            "length"
        )

        position_aggs = (F.min("at").alias("first_at"), F.max("at").alias("last_at"))
        seeds = ngrams.groupBy("seed", "item", "length").agg(*position_aggs)
        template_length = F.coalesce(
            F.when(F.isnotnull("n_items"), F.col("n_words")), F.lit(0)
        ).alias("template")
        return (
            seeds.join(shared_seeds, "seed", "left")
            .join(templates, "item", "left")
            .select(*seeds.columns, template_length)
        )

    def _hits(self, texts: DataFrame, seed_filter: _BitmapFilter) -> DataFrame:
        """Return the hash (`seed`) and start position (`place`) of each n-gram that passes the seed filter."""

        def find_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_size(batches):
                ngrams, counts = hash_ngrams(
                    *hash_words(map(plain_words, batch["text"].to_pylist())),
                    self.seed_words,
                )
                ngrams = ngrams.view(np.int64)
                offsets = lengths_to_offsets(counts)
                hit_indices = np.flatnonzero(seed_filter.passes(ngrams))
                row_indices = np.searchsorted(offsets, hit_indices, "right") - 1
                hits = {
                    "row_key": batch["row_key"].take(row_indices),
                    "seed": ngrams[hit_indices],
                    "place": hit_indices - offsets[row_indices],
                }
                yield pa.record_batch(hits)

        return texts.select("row_key", "text").mapInArrow(
            find_hits, f"{_ROW_KEY_DDL}, seed BIGINT, place BIGINT"
        )

    def _passages(self, hits: DataFrame, seeds: DataFrame) -> DataFrame:
        """Return candidate word ranges, from `low` to `high`, that cover every alignment through a seed."""
        item_length = F.col("length")
        hit_position = F.col("place")
        # Group seeds on nearby diagonals into one range, which reduces alignment work without losing matches.
        hits_by_band = hits.join(seeds, "seed").groupBy(
            "row_key", "item", F.floor((hit_position - F.col("first_at")) / item_length)
        )
        # Each item word spans one passage word plus as many insertions as its match score can offset.
        span_per_word = 1 + MATCH // -GAP
        ranges = hits_by_band.agg(
            F.min(hit_position - span_per_word * F.col("last_at")).alias("low"),
            F.max(
                hit_position + span_per_word * (item_length - F.col("first_at"))
            ).alias("high"),
            F.min("template").alias("template"),
        )
        return ranges.select("row_key", "item", "low", "high", "template")

    def _align(
        self, texts: DataFrame, passages: DataFrame, items: DataFrame
    ) -> DataFrame:
        """Align candidate passages with their items and return the alignments that meet the leak threshold."""
        text_filter = _BitmapFilter(passages, "row_key.text_hash")

        def prefilter_texts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(
                    text_filter.passes(batch["row_key"].field("text_hash").to_numpy())
                )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_size(batches):
                yield from self._score(batch)

        # Chunk the candidates, because shared n-grams can give a document too many to collect into one row.
        row_number = F.row_number().over(
            Window.partitionBy("row_key").orderBy("item", "low")
        )
        chunked = passages.withColumn(
            "part", F.floor(row_number / _CANDIDATES_PER_ROW)
        ).join(items, "item")
        candidate = F.struct("item", "item_id", "words", "low", "high", "template")
        candidates_by_doc = chunked.groupBy("row_key", "part").agg(
            F.collect_list(candidate).alias("candidates")
        )
        candidate_texts = texts.mapInArrow(
            prefilter_texts, f"doc_id BIGINT, text STRING, {_ROW_KEY_DDL}"
        )
        schema = (
            f"{_ROW_KEY_DDL}, doc_id BIGINT, item BIGINT, item_id {dict(items.dtypes)['item_id']}, "
            "alignment_score BIGINT, similarity DOUBLE, first_word BIGINT, end_word BIGINT"
        )
        return candidate_texts.join(candidates_by_doc, "row_key").mapInArrow(
            score_batches, schema
        )

    def _score(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words, lengths = hash_words(map(plain_words, batch["text"].to_pylist()))
        candidates = pc.list_flatten(batch["candidates"])
        row_indices = pc.list_parent_indices(batch["candidates"]).to_numpy()
        low, high = (
            np.clip(candidates.field(name).to_numpy(), 0, lengths[row_indices])
            for name in ("low", "high")
        )
        starts = lengths_to_offsets(lengths)[row_indices] + low
        widths = high - low
        item_words, item_lengths = flatten_lists(candidates.field("words"))
        item_starts = lengths_to_offsets(item_lengths)[:-1]
        min_required_words = np.minimum(item_lengths, self.short_match)
        max_required_words = self.long_match + candidates.field("template").to_numpy()
        thresholds = MATCH * np.clip(
            self.item_share * item_lengths, min_required_words, max_required_words
        )

        def gather_pairs(indices: slice | np.ndarray) -> tuple[np.ndarray, ...]:
            passages = words[concat_ranges(starts[indices], widths[indices])].view(
                np.int64
            )
            return (
                passages,
                widths[indices],
                item_words[concat_ranges(item_starts[indices], item_lengths[indices])],
                item_lengths[indices],
            )

        upper_bounds = np.concatenate(
            [
                score_bounds(*gather_pairs(chunk))
                for chunk in bounded_slices(widths, _CELLS_PER_BATCH)
            ]
        )
        viable_indices = np.flatnonzero(upper_bounds >= thresholds)
        for chunk in bounded_slices(widths[viable_indices], _CELLS_PER_BATCH):
            indices = viable_indices[chunk]
            scores, match_starts, match_ends = align(*gather_pairs(indices))
            alignments = {
                "row_key": batch["row_key"].take(row_indices[indices]),
                "doc_id": batch["doc_id"].take(row_indices[indices]),
                "item": candidates.field("item").take(indices),
                "item_id": candidates.field("item_id").take(indices),
                "alignment_score": scores,
                "similarity": scores / (MATCH * item_lengths[indices]),
                "first_word": low[indices] + match_starts,
                "end_word": low[indices] + match_ends,
            }
            yield pa.record_batch(alignments).filter(scores >= thresholds[indices])
