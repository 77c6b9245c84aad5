"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF (:mod:`tickloom.llm.crf`) is trained on word labels, taken from annotated spans or inferred
from document labels (:mod:`tickloom.llm.markers`). Forward-backward gives each word's marginal
probability of being toxic. Consecutive high-probability words form the toxic spans, and logistic
calibration maps the count and density of toxic words to a document score. Training uses a bounded
sample. Scoring is a single pass with no shuffle and depends only on the text.

Edge cases: null or empty text has no spans and scores the same as a text with no toxic words. Each
text is one sequence regardless of length. Duplicate rows are each scored, and empty input gives
empty output. If the training data lacks either class, the model flags nothing as toxic. Existing
``toxicity`` and ``toxic_spans`` columns are overwritten; all other columns are preserved.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tickloom.llm.arrays import segment_sums
from tickloom.llm.batches import to_list_array, map_texts, to_struct_array
from tickloom.llm.crf import HASH_BITS, Tagger, Tokens, fit_tagger
from tickloom.llm.fitting import (
    Calibration,
    SampleLimits,
    calibrate,
    sample_labelled_docs,
)
from tickloom.llm.frames import with_struct_fields
from tickloom.llm.markers import label_words

THRESHOLD = 0.5
SAMPLE_LIMITS = SampleLimits(texts_per_label=2_000, total_bytes=5 << 20)

_PREDICTION_SCHEMA = (
    "toxicity double, toxic_spans array<struct<start: long, end: long, peak: double>>"
)
_FORBIDDEN_SCORE = -20.0


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF word tagger and the calibration that maps its marginals to a document score."""

    tagger: Tagger
    calibration: Calibration


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_spans`` columns computed from ``text``.

    Each span is a code point range ``[start, end)``; ``peak`` is its highest word probability.
    """
    return with_struct_fields(
        docs, map_texts(docs, partial(_predict_toxicity, model), _PREDICTION_SCHEMA)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows with toxicity below ``threshold``, leaving the schema unchanged."""
    return docs.filter(
        map_texts(docs, partial(_predict_toxicity, model), _PREDICTION_SCHEMA)[
            "toxicity"
        ]
        < threshold
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    spans: DataFrame | None = None,
    limits: SampleLimits = SAMPLE_LIMITS,
) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id``, ``toxic`` as 0 or 1), sampling within ``limits``.

    ``spans`` optionally annotates toxic text in the labelled documents as ``doc_id`` and a code
    point range ``[start, end)``. If omitted, word labels are inferred from the document labels.
    """
    sample = sample_labelled_docs(docs, labels, "toxic", limits)
    if sample.labels.all() or not sample.labels.any():
        tagger = Tagger(np.zeros(1 << HASH_BITS), _FORBIDDEN_SCORE, 0.0)
        return ToxicityModel(tagger, Calibration(np.zeros(2), _FORBIDDEN_SCORE))
    tokens = Tokens(sample.texts)
    if spans is None:
        tagger = fit_tagger(*label_words(sample.texts, sample.labels))
    else:
        tagger = fit_tagger(tokens, _span_overlap_mask(tokens, sample.ids, spans))
    return ToxicityModel(
        tagger, calibrate(_document_features(tagger.marginals(tokens), tokens), sample)
    )


def _span_overlap_mask(
    tokens: Tokens, doc_ids: pa.Array, spans: DataFrame
) -> np.ndarray:
    """Return a mask of the words in the sampled documents that overlap an annotated span."""
    indexed_ids = pa.table({"doc_id": doc_ids, "text_no": np.arange(len(doc_ids))})
    sampled_ids = broadcast(spans.sparkSession.createDataFrame(indexed_ids))
    sampled_spans = (
        spans.select("doc_id", "start", "end")
        .dropna()
        .join(sampled_ids, "doc_id")
        .distinct()
    )
    mask = np.zeros(len(tokens.forms), bool)
    for _, start, end, text_no in sampled_spans.collect():
        word_slice = slice(*tokens.bounds[text_no : text_no + 2])
        mask[word_slice] |= (tokens.starts[word_slice] < end) & (
            start < tokens.ends[word_slice]
        )
    return mask


def _document_features(marginals: np.ndarray, tokens: Tokens) -> np.ndarray:
    """Per text, the amount and the density of toxic words, each squashed to between 0 and 1.

    Squaring the marginals keeps the faint suspicion on every word from adding up in a long text.
    """
    soft_count = segment_sums(marginals**2, tokens.bounds, np.float64)
    density_pct = 100 * soft_count / (np.diff(tokens.bounds) + 20)
    return np.column_stack(
        [soft_count / (soft_count + 2), density_pct / (density_pct + 0.5)]
    )


def _predict_toxicity(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    tokens = Tokens(texts)
    marginals = model.tagger.marginals(tokens)
    is_toxic = marginals >= THRESHOLD
    extends_span = is_toxic & np.roll(is_toxic, 1) & tokens.linked
    first = np.flatnonzero(is_toxic & ~extends_span)
    last = np.flatnonzero(is_toxic & ~np.roll(extends_span, -1))
    peaks = np.maximum.reduceat(marginals, first)
    spans = to_struct_array(
        start=tokens.starts[first], end=tokens.ends[last], peak=peaks
    )
    return to_struct_array(
        toxicity=model.calibration(_document_features(marginals, tokens)),
        toxic_spans=to_list_array(spans, np.searchsorted(first, tokens.bounds)),
    )
