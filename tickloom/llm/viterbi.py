"""Subword segmentation of sorted words, computing one Viterbi column per trie node.

The best segmentation of a prefix is independent of what follows it. Iterating over sorted words is
a depth-first traversal of their trie, so each word reuses the columns of the prefix it shares with
the previous word and computes columns only for its remaining characters.

A unigram model scores each piece by its log probability. A byte-pair encoding (BPE) model has merge
ranks instead, and summing those would not reproduce its segmentation. However, a sequence of pieces
is the BPE encoding of its text if and only if every adjacent pair is the encoding of its own text
(Berglund and van der Merwe, 2023). A BPE transition therefore scores 0 for a valid pair and
negative infinity otherwise, and the only path with a finite score is the encoding.
"""

import itertools
import math
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from typing import Any

# Each of the two caches is cleared at this size, limiting memory to about 100 MB per worker.
MEMO_ENTRIES = 400_000
# SentencePiece subtracts this from the lowest score for an out-of-vocabulary character.
UNKNOWN_PENALTY = 10.0


class _MemoCache(dict):
    """A memoization cache for a single-argument function, cleared when full."""

    def __init__(self, compute: Callable[[Any], Any]) -> None:
        super().__init__()
        self._compute = compute

    def __missing__(self, key: Hashable) -> Any:
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class Segmenter:
    """Segments words by ``scores``: merge priorities if ``by_merges``, else log probabilities."""

    def __init__(self, scores: Mapping[str, float], by_merges: bool) -> None:
        self._scores = scores
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._beginnings = {piece[:n] for piece in scores for n in range(len(piece))}
        self._moves = _MemoCache(self._move)
        self._steps = _MemoCache(self._merge_step if by_merges else self._unigram_step)

    def segment(self, words: Iterable[str]) -> Iterator[list[str]]:
        """Yield the pieces of each word. An out-of-vocabulary character becomes its own piece."""
        transitions = self._moves
        pair_scores = self._steps
        neg_inf = -math.inf
        # One column per character of the current word: (best score, last piece, pending suffix).
        columns, prev_word = [(0.0, "", "")], ""
        for word in words:
            prefix_len = 0
            for word_char, prev_word_char in zip(word, prev_word, strict=False):
                if word_char != prev_word_char:
                    break
                prefix_len += 1
            del columns[prefix_len + 1 :]
            suffix = columns[-1][2]
            for char in word[prefix_len:]:
                suffix, candidates = transitions[suffix + char]
                best_score, best_piece = neg_inf, char
                for piece in candidates:
                    score, prev_piece, _ = columns[-len(piece)]
                    score += pair_scores[prev_piece, piece]
                    if score > best_score:
                        best_score, best_piece = score, piece
                        if not score:
                            break
                columns.append((best_score, best_piece, suffix))
            pieces, end = [], len(word)
            while end:
                pieces.append(piece := columns[end][1])
                end -= len(piece)
            prev_word = word
            yield pieces[::-1]

    def _move(self, text: str) -> tuple[str, tuple[str, ...]]:
        """Return the longest suffix that can extend to a piece, and the pieces ending ``text``."""
        suffixes = [text[n:] for n in range(len(text) + 1)]
        pieces = tuple(
            suffix for suffix in suffixes if suffix in self._scores or len(suffix) == 1
        )
        return next(suffix for suffix in suffixes if suffix in self._beginnings), pieces

    def _unigram_step(self, pair: tuple[str, str]) -> float:
        return self._scores.get(pair[1], self._unknown_score)

    def _merge_step(self, pair: tuple[str, str]) -> float:
        """Return 0 if BPE merging (by priority, then leftmost) reproduces ``pair``, else -inf."""
        get_priority = self._scores.get
        parts = list("".join(pair))
        while len(parts) > 1:
            priorities = [
                get_priority(a + b, -math.inf) for a, b in itertools.pairwise(parts)
            ]
            best_idx = priorities.index(max(priorities))
            if priorities[best_idx] == -math.inf:
                break
            parts[best_idx : best_idx + 2] = [parts[best_idx] + parts[best_idx + 1]]
        return 0.0 if parts == [piece for piece in pair if piece] else -math.inf
