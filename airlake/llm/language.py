"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword of +1 and -1 values. Each bit defines a binary split of the languages, learned
by a logistic classifier over hashed character n-grams. A text is assigned the language with the nearest codeword,
which tolerates a few misclassified bits. The distance is the logistic loss, weighted by each classifier's accuracy
on that language (Escalera, Pujol and Radeva, "Loss-Weighted Decoding for Error-Correcting Output Coding",
2008). If the top two scores are close, the text is flagged as ambiguous.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.llm.frames import configure_for_text
from airlake.llm.ragged import (
    TEXT_BYTES_PER_BATCH,
    bounded_slices,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_starts,
)

UNDETERMINED = "und"
SAMPLE_ROWS = 6_000
EXCERPT_LENGTHS = (12, 40, 160)
MIN_SCORE_GAP = 0.2

_NGRAM_ORDERS = 4
_FEATURE_BITS = 17
_HASH_MULTIPLIER = 0x9E3779B1
_POSITIONS_PER_BATCH = 1 << 14
# Smoothing term added to the text length when averaging feature weights, so very short texts get small margins.
_PRIOR_LENGTH = 8
_EPOCHS = 3
_LEAST_STEPS = 32
_EXCERPTS_PER_STEP = 256
_LEARNING_RATE = 0.5
_PREDICTION_TYPE = "STRUCT<lang_pred STRING, score DOUBLE, ambiguous BOOLEAN>"


def build_codewords(n_languages: int, seed: int = 0) -> np.ndarray:
    """Build one +1/-1 codeword per language: exhaustive for up to six languages, else the best of 50 random codes."""
    if n_languages <= 6:
        splits = np.arange(1, 2 ** max(n_languages - 1, 0))
        return (splits >> np.arange(n_languages)[:, None] & 1) * 2.0 - 1
    rng = np.random.default_rng(seed)
    balanced_splits = np.tile(
        np.arange(n_languages)[:, None] % 2 * 2.0 - 1,
        math.ceil(8 * math.log2(n_languages)),
    )
    candidates = (rng.permuted(balanced_splits, axis=0) for _ in range(50))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def _normalise_code_points(
    texts: Sequence[str | None],
) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points and text lengths, collapsing each run of ASCII non-letters to one space.

    Each text is padded with trailing spaces so that n-grams never cross into the next text. Lengths exclude them.
    """
    padded_texts = [f" {(text or '').lower()}{' ' * _NGRAM_ORDERS}" for text in texts]
    code_points = np.frombuffer("".join(padded_texts).encode("utf-32-le"), np.uint32)
    offsets = lengths_to_offsets([len(text) for text in padded_texts])
    is_separator = (code_points < ord("a")) | (code_points > ord("z")) & (
        code_points < 128
    )
    keep_mask = ~(is_separator & np.roll(is_separator, 1))
    keep_mask[offsets[:-1]] = True
    keep_mask[
        concat_ranges(offsets[1:] - _NGRAM_ORDERS, np.full(len(texts), _NGRAM_ORDERS))
    ] = True
    lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64) - _NGRAM_ORDERS
    return np.where(is_separator, np.uint32(ord(" ")), code_points)[keep_mask], lengths


def _iter_ngram_features(
    code_points: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of each position's text index and n-gram hashes, given the output of `_normalise_code_points`."""
    positions = concat_ranges(lengths_to_offsets(lengths + _NGRAM_ORDERS)[:-1], lengths)
    text_ids = segment_ids(lengths)
    for start in range(0, len(positions), _POSITIONS_PER_BATCH):
        batch = positions[start : start + _POSITIONS_PER_BATCH]
        hashes = np.zeros(len(batch), np.uint32)
        features = np.empty((_NGRAM_ORDERS, len(batch)), np.intp)
        for order in range(_NGRAM_ORDERS):
            hashes = (
                (hashes ^ hashes >> 15) + code_points[batch + order]
            ) * _HASH_MULTIPLIER
            features[order] = hashes >> 32 - _FEATURE_BITS
        yield text_ids[start : start + _POSITIONS_PER_BATCH], features


def _compute_margins(
    weights: np.ndarray, code_points: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute each bit classifier's margin over the full length of each text."""
    sums = np.zeros((len(lengths), weights.shape[1]))
    for text_ids, features in _iter_ngram_features(code_points, lengths):
        position_scores = weights.take(features[0], axis=0)
        for order_features in features[1:]:
            position_scores += weights.take(order_features, axis=0)
        starts = run_starts(text_ids)
        sums[text_ids[starts]] += np.add.reduceat(
            position_scores, starts, dtype=np.float64
        )
    return sums / (lengths + _PRIOR_LENGTH)[:, None]


def _fit_bit_classifiers(
    excerpts: np.ndarray, bits: np.ndarray, sample_weights: np.ndarray, seed: int
) -> np.ndarray:
    """Fit one logistic regression per column of `bits`, training them together with AdaGrad."""
    weights = np.zeros((1 << _FEATURE_BITS, bits.shape[1]), np.float32)
    squared_grad_sums = np.full_like(weights, 1e-4)
    rng = np.random.default_rng(seed)
    n_steps = max(len(bits) // _EXCERPTS_PER_STEP, min(len(bits), _LEAST_STEPS))
    for _ in range(_EPOCHS):
        for batch in np.array_split(rng.permutation(len(bits)), n_steps):
            code_points, lengths = _normalise_code_points(excerpts[batch])
            error_probs = np.exp(
                -np.logaddexp(
                    0, bits[batch] * _compute_margins(weights, code_points, lengths)
                )
            )
            residuals = (
                bits[batch]
                * error_probs
                * (sample_weights[batch] / (lengths + _PRIOR_LENGTH))[:, None]
            )
            for text_ids, features in _iter_ngram_features(code_points, lengths):
                feature_ids, inverse = np.unique(features.ravel(), return_inverse=True)
                gradient = np.stack(
                    [
                        np.bincount(inverse, np.tile(residual[text_ids], _NGRAM_ORDERS))
                        for residual in residuals.T
                    ],
                    axis=1,
                )
                squared_grad_sums[feature_ids] += gradient**2
                weights[feature_ids] += (
                    _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[feature_ids])
                )
    return weights


class LanguageModel(NamedTuple):
    """An ECOC model: languages, their codewords, classifier weights, and per-language loss weights for each bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, sample_rows: int = SAMPLE_ROWS, seed: int = 0
    ) -> "LanguageModel":
        """Train on rows that have a non-null `lang` and at least one letter in `text`.

        Samples at most `sample_rows` rows, with an equal quota per language. Each row contributes one excerpt per
        length in `EXCERPT_LENGTHS`, at a pseudo-random offset. The sample is deterministic for given rows and seed.
        """
        sample = _sample_training_data(docs, sample_rows, seed).collect()
        languages = sorted({row.lang for row in sample})
        code = build_codewords(len(languages), seed)
        if len(languages) < 2:
            return cls(
                languages, code, np.zeros((1 << _FEATURE_BITS, 0), np.float32), code
            )
        excerpts = np.array(
            [excerpt for row in sample for excerpt in row.excerpts], object
        )
        labels = np.repeat(
            [languages.index(row.lang) for row in sample], len(EXCERPT_LENGTHS)
        )
        class_counts = np.bincount(labels)
        weights = _fit_bit_classifiers(
            excerpts, code[labels], class_counts.mean() / class_counts[labels], seed
        )

        n_correct = np.ones_like(code)
        np.add.at(
            n_correct,
            labels,
            code[labels] * _compute_margins(weights, *_normalise_code_points(excerpts))
            > 0,
        )
        return cls(
            languages, code, weights, n_correct / n_correct.mean(axis=1, keepdims=True)
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of bit margins to language probabilities. The nearest codeword scores highest."""
        positive_loss = np.logaddexp(0, -margins)
        negative_loss = np.logaddexp(0, margins)
        distance = positive_loss @ (self.reliability * (self.code > 0)).T
        distance += negative_loss @ (self.reliability * (self.code < 0)).T
        # Softmax temperature: codewords differ in about half their bits, whose classifiers share the same features.
        similarity = np.exp(
            (distance.min(axis=1, keepdims=True) - distance)
            / ((self.code.shape[1] + 1) / 2)
        )
        return similarity / similarity.sum(axis=1, keepdims=True)

    def predict(
        self, texts: pa.Array, min_score_gap: float = MIN_SCORE_GAP
    ) -> pa.StructArray:
        """Return `lang_pred`, `score` and `ambiguous` for each text. See `identify_languages` for details."""
        # Two leading zero columns represent `und`, so there are always at least two scores to compare.
        probabilities = np.zeros((len(texts), len(self.languages) + 2))
        has_letter = np.asarray(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        valid_indices = np.flatnonzero(has_letter & bool(self.languages))
        for batch in bounded_slices(
            pc.binary_length(texts.take(valid_indices)).to_numpy(),
            TEXT_BYTES_PER_BATCH // 4,
        ):
            margins = _compute_margins(
                self.weights,
                *_normalise_code_points(texts.take(valid_indices[batch]).to_pylist()),
            )
            probabilities[valid_indices[batch], 2:] = self.decode(margins)
        second_score, top_score = np.sort(probabilities, axis=1)[:, -2:].T.round(6)
        lang_pred = pa.array([UNDETERMINED, UNDETERMINED, *self.languages]).take(
            probabilities.argmax(axis=1)
        )
        ambiguous = (top_score == 0) | (top_score - second_score < min_score_gap)
        return pa.StructArray.from_arrays(
            [lang_pred, top_score, ambiguous], ["lang_pred", "score", "ambiguous"]
        )


def _has_letter() -> Column:
    return F.col("text").cast("string").rlike(r"\p{L}")


def _sample_training_data(docs: DataFrame, sample_rows: int, seed: int) -> DataFrame:
    labelled_df = docs.select(
        F.col("lang").cast("string").alias("lang"),
        F.col("text").cast("string").alias("text"),
    )
    labelled_df = labelled_df.filter(F.col("lang").isNotNull() & _has_letter())
    hashed_df = labelled_df.withColumns(
        {"draw": F.xxhash64(F.lit(seed), "text"), "n_chars": F.char_length("text")}
    )
    excerpts = [
        F.substring(
            "text",
            F.pmod(
                F.hash("draw", F.lit(n)), F.greatest(F.col("n_chars") - n + 1, F.lit(1))
            )
            + 1,
            n,
        )
        for n in EXCERPT_LENGTHS
    ]
    # Keep the lowest hash per language and bucket. This deduplicates texts and avoids sorting a language in one task.
    n_buckets = max(
        sample_rows // max(docs.select("lang").dropna().distinct().count(), 1), 1
    )
    lowest_hash_row = F.min(
        F.struct("draw", F.array(*excerpts).alias("excerpts"))
    ).alias("row")
    sampled_df = hashed_df.groupBy(F.pmod("draw", n_buckets).alias("lane"), "lang").agg(
        lowest_hash_row
    )
    return (
        sampled_df.orderBy("lane", "lang")
        .limit(sample_rows)
        .select("lang", "row.excerpts")
    )


def _with_prediction(
    docs: DataFrame, model: LanguageModel, min_score_gap: float
) -> DataFrame:
    """Return each input `row` as a struct with its `prediction`. Broadcast size depends only on the language count."""
    broadcast_model = configure_for_text(docs.sparkSession).sparkContext.broadcast(
        tuple(model)
    )

    @F.arrow_udf(_PREDICTION_TYPE)
    def predict(texts: pa.Array) -> pa.Array:
        return LanguageModel(*broadcast_model.value).predict(texts, min_score_gap)

    # Mark the UDF nondeterministic so that Spark evaluates it once instead of inlining it into a downstream filter.
    prediction = predict.asNondeterministic()(F.col("text").cast("string"))
    return docs.select(F.struct("*").alias("row"), prediction.alias("prediction"))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = MIN_SCORE_GAP
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, its probability `score`, and `ambiguous` for each (`doc_id`, `text`) row.

    Predictions use the full text and no other input. A prediction is ambiguous if the top two scores differ by less
    than `min_score_gap`; ties are broken alphabetically. Texts that are null or have no letters are labelled `und`
    with score 0 and flagged as ambiguous, as are all texts if the model had no training data. Null and duplicate ids
    are preserved, other columns are ignored, and empty input produces empty output.
    """
    return _with_prediction(docs.select("doc_id", "text"), model, min_score_gap).select(
        "row.doc_id", "prediction.*"
    )


def filter_identified_docs(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = MIN_SCORE_GAP
) -> DataFrame:
    """Drop rows that `identify_languages` marks as `und` or ambiguous, preserving all columns.

    If the model had no training data, only rows whose text has no letters are dropped.
    """
    if not model.languages:
        return docs.filter(_has_letter())
    is_identified = ~F.col("prediction.ambiguous") & (
        F.col("prediction.lang_pred") != UNDETERMINED
    )
    return (
        _with_prediction(docs, model, min_score_gap)
        .filter(is_identified)
        .select("row.*")
    )
