"""Quality filtering with two heuristic rules and a calibrated classifier on hashed n-grams.

The classifier is a logistic regression on the relative frequencies of word unigrams and bigrams
and character 3-grams and 4-grams. It is trained with 3-fold cross-validation on a bounded sample
of labelled rows. The fold weights are averaged, and the out-of-fold scores are used for
probability calibration. Scoring is a single pass over Arrow batches, with no shuffle.

Edge cases: null or empty text has no words and fails the heuristic rules. Text is never truncated.
Duplicate rows are scored independently, and empty input gives empty output. The probability
threshold is inclusive. If the training sample lacks either class, every probability is 0.5 and the
heuristic rules alone determine the result. Output columns overwrite existing columns of the same
name; all other columns are preserved.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tickloom.llm.arrays import (
    sizes_to_offsets,
    to_code_points,
    find_words,
    is_in,
    is_space,
    mix64,
    segment_ids,
    concat_ranges,
    hash_spans,
    segment_sums,
    append_newline,
    to_utf8_bytes,
    hash_windows,
)
from tickloom.llm.batches import map_texts, iter_slices, to_struct_array
from tickloom.llm.fitting import (
    Calibration,
    SampleLimits,
    calibrate,
    sample_labelled_docs,
    log_loss,
    minimize,
)
from tickloom.llm.frames import with_struct_fields

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
CHAR_NGRAM_SIZES = (3, 4)
HASH_BITS = 18
N_FOLDS = 3
# Keep regularisation weak: relative frequencies are small, so they need large weights.
L2_PENALTY = 1e-3
SAMPLE_LIMITS = SampleLimits(texts_per_label=1_000, total_bytes=2 << 20)

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "probability double"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Word count, repetition and probability thresholds that a document must meet."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


DEFAULT_THRESHOLDS = QualityThresholds()


@dataclass(frozen=True)
class QualityModel:
    """Hash bucket weights and the calibration that maps a raw score to a probability."""

    weights: np.ndarray
    calibration: Calibration


def judge_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Add quality metrics and filter flags for each ``text``.

    Words are split on ASCII whitespace. Adds ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line),
    ``n_repeat_words`` (words covered by a repeated trigram), ``probability`` (of good quality),
    ``base_failed`` (failed a heuristic rule) and ``kept``.
    """
    return with_struct_fields(docs, _evaluate_quality(docs, model, thresholds))


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Filter to the rows :func:`judge_quality` marks as ``kept``, leaving the schema unchanged."""
    return docs.where(_evaluate_quality(docs, model, thresholds)["kept"])


def _evaluate_quality(
    docs: DataFrame, model: QualityModel, thresholds: QualityThresholds
) -> Column:
    metrics = map_texts(docs, partial(_compute_metrics, model), _METRICS_SCHEMA)
    n_words = metrics["n_words"]
    is_repetitive = (
        100 * metrics["n_repeat_words"] > thresholds.max_repeat_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | is_repetitive
    passes_filter = ~base_failed & (
        metrics["probability"] >= thresholds.min_probability
    )
    return metrics.withField("base_failed", base_failed).withField(
        "kept", passes_filter
    )


def fit_quality(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SAMPLE_LIMITS
) -> QualityModel:
    """Train the quality classifier on a sample bounded by ``limits``.

    ``labels`` must have ``doc_id`` and ``quality`` columns, where 1 means good quality.
    """
    sample = sample_labelled_docs(docs, labels, "quality", limits)
    weights = np.zeros(1 << HASH_BITS, np.float32)
    if sample.labels.all() or not sample.labels.any():
        return QualityModel(weights, Calibration(np.zeros(1), 0.0))

    design_matrix = _DesignMatrix(sample.texts)
    folds = np.argsort(np.argsort(sample.labels, kind="stable")) % N_FOLDS
    out_of_fold_scores = np.zeros(len(folds))
    for fold in range(N_FOLDS):
        fold_weights = design_matrix.regress(sample.labels, folds != fold)
        out_of_fold_scores[folds == fold] = design_matrix.totals(fold_weights)[
            folds == fold
        ]
        weights += fold_weights / N_FOLDS
    return QualityModel(weights, calibrate(out_of_fold_scores[:, None], sample))


class _TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace."""

    def __init__(self, texts: pa.Array) -> None:
        self._texts = append_newline(texts)
        self._data, self._bounds = to_utf8_bytes(self._texts)
        self._words = find_words(~is_space(self._data), self._bounds)
        self._hashes = hash_spans(self._data, self._words.starts, self._words.ends)

    def counts(self) -> dict[str, np.ndarray]:
        """Return the per-text counts used for the heuristic rules and reporting."""
        words = self._words
        n_spaces = np.diff(self._bounds) - segment_sums(
            words.ends - words.starts, words.bounds
        )
        return {
            "n_words": np.diff(words.bounds),
            "word_chars": pc.utf8_length(self._texts).to_numpy() - n_spaces,
            "n_symbols": segment_sums(is_in(self._data, SYMBOLS), self._bounds),
            "n_dup_lines": self._n_duplicate_lines(),
            "n_repeat_words": self._n_repeated_words(),
        }

    def n_grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram type, yield every occurrence's hash bucket and the per-text offsets."""
        unigrams = self._hashes
        offsets = self._words.bounds
        bigrams, bigram_offsets = hash_windows(unigrams, offsets, 2)
        # Put all repeated-word bigrams in one bucket; individually they are too rare to learn from.
        bigram_starts = concat_ranges(offsets[:-1], np.diff(bigram_offsets))
        bigrams[unigrams[bigram_starts] == unigrams[bigram_starts + 1]] = 0
        code_points = to_code_points(self._texts)
        char_ngrams = (hash_windows(*code_points, width) for width in CHAR_NGRAM_SIZES)
        for hashes, hash_offsets in (
            (unigrams, offsets),
            (bigrams, bigram_offsets),
            *char_ngrams,
        ):
            yield (hashes >> 64 - HASH_BITS).view(np.int64), hash_offsets

    def _n_duplicate_lines(self) -> np.ndarray:
        starts, ends, offsets = find_words(self._data != ord("\n"), self._bounds)
        first_word, next_word = np.searchsorted(self._words.starts, [starts, ends])
        is_duplicate = _duplicate_mask(
            hash_spans(self._data, starts, ends), offsets, keep="first"
        )
        return segment_sums(is_duplicate & (first_word < next_word), offsets)

    def _n_repeated_words(self) -> np.ndarray:
        offsets = self._words.bounds
        window_hashes, window_offsets = hash_windows(
            self._hashes, offsets, REPEAT_WINDOW
        )
        starts = concat_ranges(offsets[:-1], np.diff(window_offsets))
        repeated_starts = starts[
            _duplicate_mask(window_hashes, window_offsets, keep=False)
        ]
        is_covered = np.zeros(len(self._hashes), bool)
        is_covered[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
        return segment_sums(is_covered, offsets)


def _duplicate_mask(
    hashes: np.ndarray, offsets: np.ndarray, keep: str | bool
) -> np.ndarray:
    """Flag duplicate hashes within each text; ``keep`` is passed to ``pd.Index.duplicated``."""
    salts = np.repeat(mix64(np.arange(len(offsets) - 1)), np.diff(offsets))
    return pd.Index(hashes + salts).duplicated(keep)


def _compute_metrics(model: QualityModel, texts: pa.Array) -> pa.Array:
    tokenized = _TokenizedTexts(texts)
    scores = sum(
        segment_sums(model.weights[buckets], offsets, np.float64)
        / np.maximum(np.diff(offsets), 1)
        for buckets, offsets in tokenized.n_grams()
    )
    return to_struct_array(
        **tokenized.counts(), probability=model.calibration(scores[:, None])
    )


class _DesignMatrix:
    """Sparse matrix of relative n-gram frequencies, with one row per sampled text."""

    def __init__(self, texts: pa.Array) -> None:
        parts = zip(*map(self._rows, iter_slices(texts)), strict=True)
        self._buckets, self._frequencies, self._sizes = map(np.concatenate, parts)

    @staticmethod
    def _rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        flat_indices, occurrence_weights = [], []
        for buckets, offsets in _TokenizedTexts(texts).n_grams():
            text_ids = segment_ids(offsets)
            flat_indices.append(text_ids << HASH_BITS | buckets)
            occurrence_weights.append(1 / np.diff(offsets)[text_ids])
        flat_indices, inverse = np.unique(
            np.concatenate(flat_indices), return_inverse=True
        )
        row_indices, buckets = np.divmod(flat_indices, 1 << HASH_BITS)
        frequencies = np.bincount(inverse, np.concatenate(occurrence_weights))
        return buckets, frequencies, np.bincount(row_indices, minlength=len(texts))

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by the bucket weights to get a raw score for each text."""
        return segment_sums(
            weights[self._buckets] * self._frequencies,
            sizes_to_offsets(self._sizes),
            np.float64,
        )

    def regress(self, labels: np.ndarray, train_mask: np.ndarray) -> np.ndarray:
        """Fit an L2-regularised logistic regression on the rows selected by ``train_mask``.

        Returns the bucket weights. An intercept is fitted but not returned.
        """

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights, intercept = params[:-1], params[-1]
            loss, row_grads = log_loss(
                self.totals(weights) + intercept, labels, train_mask
            )
            entry_grads = np.repeat(row_grads, self._sizes) * self._frequencies
            gradient = (
                np.bincount(self._buckets, entry_grads, len(weights))
                + L2_PENALTY * weights
            )
            return loss + L2_PENALTY / 2 * weights @ weights, np.append(
                gradient, row_grads.sum()
            )

        return minimize(objective, np.zeros((1 << HASH_BITS) + 1), max_steps=25)[:-1]
