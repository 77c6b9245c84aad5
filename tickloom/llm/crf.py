"""A linear-chain conditional random field (CRF) that tags words as inside or outside a span.

With two tags, the score of a tag sequence reduces to the sum of the scores of words tagged
*inside*, plus a *coupling* (transition) weight for each adjacent pair of inside words. A word's
score comes from hashed features: the word itself, its prefixes and suffixes, and its neighbours.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from tickloom.llm.arrays import (
    GOLDEN_GAMMA,
    to_code_points,
    find_words,
    mix64,
    hash_spans,
    append_newline,
)
from tickloom.llm.fitting import minimize

PREFIX_LENGTHS = range(3, 11)
SUFFIX_LENGTHS = range(3, 5)
HASH_BITS = 19
RIDGE = 0.3
_MAX_SCORE = 40.0


def _fold_code_point(code: int) -> int:
    character = chr(code)
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


# Maps letters, marks and digits to lowercase, others to 0. The last entry covers all higher planes.
_FOLDED = np.array([*map(_fold_code_point, range(0xFFFF)), 0xFFFF], "<u2")


class Tokens:
    """A batch of texts tokenized into case-insensitive runs of letters, marks and digits.

    Attributes:
        starts, ends: Code point offsets of each word, relative to the start of its text.
        bounds: Offsets that delimit the words of each text.
        linked: Whether a word follows another in the same text.
        forms: The index of each word among the distinct word forms.
        features: One column of hashes per form, whole word first. Missing affixes are 0.
    """

    def __init__(self, texts: pa.Array) -> None:
        code_points, text_offsets = to_code_points(append_newline(texts))
        folded = _FOLDED.take(code_points, mode="clip")
        starts, ends, self.bounds = find_words(folded != 0, text_offsets)
        text_starts = np.repeat(text_offsets[:-1], np.diff(self.bounds))
        self.starts = starts - text_starts
        self.ends = ends - text_starts
        self.linked = np.diff(text_starts, prepend=-1) == 0

        self.forms, hashes = pd.factorize(
            hash_spans(folded.view(np.uint8), 2 * starts, 2 * ends)
        )
        token_by_form = np.empty(len(hashes), np.int64)
        token_by_form[self.forms] = np.arange(len(starts))
        first = starts[token_by_form]
        last = ends[token_by_form] - 1
        prefixes = _extract_affixes(folded, first, 1, last - first + 1, PREFIX_LENGTHS)
        suffixes = _extract_affixes(folded, last, -1, last - first + 1, SUFFIX_LENGTHS)
        self.features = np.stack([hashes, *prefixes, *suffixes])

    def buckets(self) -> np.ndarray:
        """Return weight indices per form: its own features, then left and right context features."""
        word_hashes = self.features[:1]
        hashes = np.concatenate(
            [self.features, mix64(word_hashes), mix64(~word_hashes)]
        )
        return (hashes >> 64 - HASH_BITS).view(np.int64)


def _extract_affixes(
    folded: np.ndarray,
    starts: np.ndarray,
    direction: int,
    word_lengths: np.ndarray,
    affix_lengths: range,
) -> list[np.ndarray]:
    rolling_hash = mix64(np.full(len(starts), direction))
    affixes = []
    for length in range(1, affix_lengths.stop):
        rolling_hash = (
            rolling_hash + folded.take(starts + direction * (length - 1), mode="clip")
        ) * GOLDEN_GAMMA
        if length in affix_lengths:
            affixes.append(rolling_hash * (length <= word_lengths))
    return affixes


@dataclass(frozen=True)
class Tagger:
    """A fitted CRF. The weight at index 0 is reserved for missing features and is always 0."""

    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Return the probability that each word is inside a span, given its full text."""
        scores = _score_words(self, tokens, tokens.buckets())
        return forward_backward(scores, self.coupling, tokens.linked)[0]


def fit_tagger(tokens: Tokens, is_inside: np.ndarray, max_steps: int = 40) -> Tagger:
    """Fit a tagger to the ``is_inside`` labels by maximum likelihood with L2 regularization."""
    buckets = tokens.buckets()
    n_forms = buckets.shape[1]
    n_buckets = 1 << HASH_BITS
    n_pairs = np.count_nonzero(is_inside[:-1] & is_inside[1:] & tokens.linked[1:])
    # Every word contributes to the bias gradient, so scale its steps down relative to the weights.
    base_rate = (is_inside.sum() + 1) / (len(is_inside) + 2)
    bias_scale = 0.2

    def build_tagger(params: np.ndarray) -> Tagger:
        return Tagger(
            params[:-2], np.log(base_rate) + bias_scale * params[-2], params[-1]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        tagger = build_tagger(params)
        scores = _score_words(tagger, tokens, buckets)
        marginals, expected_pairs, log_partition = forward_backward(
            scores, tagger.coupling, tokens.linked
        )
        errors = marginals - is_inside
        has_previous = tokens.linked[1:]
        word_grad = np.bincount(tokens.forms, errors, n_forms)
        left_grad = np.bincount(tokens.forms[:-1], errors[1:] * has_previous, n_forms)
        right_grad = np.bincount(tokens.forms[1:], errors[:-1] * has_previous, n_forms)
        feature_grad = np.concatenate(
            [*[word_grad] * len(tokens.features), left_grad, right_grad]
        )
        weight_grad = np.bincount(buckets.ravel(), feature_grad, n_buckets)
        weight_grad[0] = 0
        loss = log_partition - scores[is_inside].sum() - tagger.coupling * n_pairs
        gradient = np.append(
            weight_grad, [bias_scale * errors.sum(), expected_pairs - n_pairs]
        )
        return loss + RIDGE / 2 * params @ params, gradient + RIDGE * params

    return build_tagger(minimize(objective, np.zeros(n_buckets + 2), max_steps))


def _score_words(tagger: Tagger, tokens: Tokens, buckets: np.ndarray) -> np.ndarray:
    weights = tagger.weights[buckets]
    forms = tokens.forms
    scores = (weights[:-2].sum(axis=0) + tagger.bias)[forms]
    scores[1:] += weights[-2][forms[:-1]] * tokens.linked[1:]
    scores[:-1] += weights[-1][forms[1:]] * tokens.linked[1:]
    return scores.clip(-_MAX_SCORE, _MAX_SCORE)


def forward_backward(
    scores: np.ndarray, coupling: float, has_previous: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Run exact inference on a batch of chains, each starting where ``has_previous`` is false.

    Returns each word's marginal probability of being inside, the expected number of adjacent
    pairs of inside words, and the log partition function.
    """
    odds = np.exp(scores)
    transition_factor = np.exp(coupling)
    has_next = np.roll(has_previous, -1)
    forward = _solve_forward_recursion(
        odds * transition_factor * has_previous, odds, has_previous.astype(float)
    )
    backward = _solve_forward_recursion(
        (odds * transition_factor * has_next)[::-1],
        odds[::-1],
        has_next[::-1].astype(float),
    )
    posterior_odds = forward * backward[::-1] / odds
    marginals = posterior_odds / (1 + posterior_odds)
    previous_odds = transition_factor * forward[:-1] * has_previous[1:]
    return (
        marginals,
        marginals[1:] @ (previous_odds / (1 + previous_odds)),
        np.log1p(forward).sum(),
    )


def _solve_forward_recursion(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + 1)``, starting from 0.

    This is the forward recursion for the odds of inside to outside. Two steps compose into one of
    the same form, so recursively halving the sequence (a parallel scan) avoids a per-word loop.
    """
    if len(a) <= 1:
        return b
    even, odd = slice(0, -1, 2), slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    x = np.zeros(len(a) + 1)
    x[2::2] = _solve_forward_recursion(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    x_prev = x[0:-1:2]
    x[1::2] = (a[0::2] * x_prev + b[0::2]) / (c[0::2] * x_prev + 1)
    return x[1:]
