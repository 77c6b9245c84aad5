"""Derive word-level labels from document-level labels.

A *marker* is a word, prefix or suffix that is significantly overrepresented in flagged documents.
Words that contain a marker in a flagged document are assumed to explain the flag and are labelled
positive. All other words are labelled negative.
"""

import numpy as np
import pandas as pd
import pyarrow as pa

from tickloom.llm.arrays import segment_ids, segment_sums, hash_windows
from tickloom.llm.crf import Tokens

# Minimum ratio of a marker's frequency in flagged documents to its frequency in unflagged ones.
MIN_ENRICHMENT = 4.0
# Minimum log-likelihood ratio for a marker. One feature in several million reaches it by chance.
MIN_LOG_LIKELIHOOD_RATIO = 13.0


def label_words(texts: pa.Array, flagged: np.ndarray) -> tuple[Tokens, np.ndarray]:
    """Return tokens and per-token labels for the texts whose labels are explained by markers.

    The search repeats on flagged texts that have no marker yet, where rare markers are easier to
    detect. Flagged texts that never get one are excluded, since their labels would be unreliable.
    """
    tokens = Tokens(texts)
    text_ids = segment_ids(tokens.bounds)
    is_unique = _non_duplicate_mask(tokens)
    n_forms = tokens.features.shape[1]
    text_form_pairs = pd.unique(
        (text_ids * n_forms + tokens.forms)[is_unique[text_ids]]
    )
    pair_texts, pair_forms = np.divmod(text_form_pairs, max(n_forms, 1))
    unflagged_counts = np.bincount(pair_forms[~flagged[pair_texts]], minlength=n_forms)
    has_marker = np.zeros(n_forms, bool)
    unexplained = flagged.copy()
    while True:
        unexplained_counts = np.bincount(
            pair_forms[unexplained[pair_texts]], minlength=n_forms
        )
        has_new_marker = _select_marker_forms(
            tokens.features, unexplained_counts, unflagged_counts
        )
        if not has_new_marker.any():
            break
        has_marker |= has_new_marker
        unexplained[pair_texts[has_new_marker[pair_forms]]] = False

    token_labels = has_marker[tokens.forms] & flagged[text_ids]
    is_usable = is_unique & ~unexplained
    return Tokens(texts.filter(is_usable)), token_labels[is_usable[text_ids]]


def _non_duplicate_mask(tokens: Tokens) -> np.ndarray:
    """Return a mask excluding near-duplicates of earlier text, which would inflate word counts."""
    windows, offsets = hash_windows(tokens.features[0][tokens.forms], tokens.bounds, 5)
    return 2 * segment_sums(pd.Index(windows).duplicated(), offsets) <= np.diff(offsets)


def _select_marker_forms(
    features: np.ndarray, flagged_counts: np.ndarray, unflagged_counts: np.ndarray
) -> np.ndarray:
    """Greedily select the word forms of the top-scoring feature until no feature is significant.

    Selected forms are removed each round so that a short prefix gets no credit for a longer one.
    """
    has_marker = np.zeros(features.shape[1], bool)
    if not (flagged_counts.any() and unflagged_counts.any()):
        return has_marker
    base_rate = flagged_counts.sum() / (flagged_counts.sum() + unflagged_counts.sum())
    form_ids = np.nonzero(features)[1]
    feature_ids = features[features != 0]
    while len(form_ids):
        feature_ids = pd.factorize(feature_ids)[0]
        hits = np.bincount(feature_ids, flagged_counts[form_ids])
        misses = np.bincount(feature_ids, unflagged_counts[form_ids])
        scores = _log_likelihood_ratio(hits, misses, base_rate)
        is_significant = scores[feature_ids] >= MIN_LOG_LIKELIHOOD_RATIO
        has_marker[form_ids[is_significant & (feature_ids == scores.argmax())]] = True
        remaining = is_significant & ~has_marker[form_ids]
        form_ids = form_ids[remaining]
        feature_ids = feature_ids[remaining]
    return has_marker


def _log_likelihood_ratio(
    hits: np.ndarray, misses: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the log-likelihood ratio against ``base_rate``, or 0 below ``MIN_ENRICHMENT``."""
    total = np.maximum(hits + misses, 1)
    ratio = hits * np.log(np.maximum(hits, 1) / (total * base_rate))
    ratio += misses * np.log(np.maximum(misses, 1) / (total * (1 - base_rate)))
    return np.where(
        hits * (1 - base_rate) >= MIN_ENRICHMENT * misses * base_rate, ratio, 0
    )
