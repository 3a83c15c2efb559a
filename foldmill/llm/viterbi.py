"""Tokenize character streams into vocabulary pieces with online Viterbi decoding.

Streams are decoded in batches, one per lane, so each step is a few vectorized operations across all lanes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd

UNKNOWN_PENALTY = 10.0
# A lane's active piece boundaries must fit in one int64 bitmask.
MAX_PIECE_LENGTH = 62
# Reserved trie node IDs: the root, and the piece for out-of-vocabulary characters.
ROOT, UNKNOWN = 0, 1

_SYMBOL_BITS = 21
_MAX_CACHED_PAIRS = 500_000


class Window(NamedTuple):
    """Partial piece matches, each with its lane, trie node, and the score and last piece of the preceding path."""

    lane: np.ndarray
    node: np.ndarray
    score: np.ndarray
    previous: np.ndarray

    @classmethod
    def opening(cls, scores: np.ndarray, pieces: np.ndarray) -> Window:
        return cls(np.arange(len(scores)), np.full(len(scores), ROOT), scores, pieces)

    def where(self, mask: np.ndarray) -> Window:
        indices = np.flatnonzero(mask)
        return Window(*(column.take(indices) for column in self))


class Commit(NamedTuple):
    """The finalized pieces that end at character offset `place`, one for each lane in `lanes`."""

    place: int
    lanes: np.ndarray
    pieces: np.ndarray


class Lattice:
    """A trie of scored vocabulary pieces. A piece is identified by its node ID, and its text is `texts[node]`.

    For a unigram model, a path's score is the sum of its piece scores. With `merges`, the scores are BPE merge
    priorities. A sequence is a valid BPE encoding if and only if re-encoding each adjacent pair from its characters
    gives the same pair. All other transitions score -inf, so the only surviving path is the BPE encoding.
    """

    def __init__(self, scores: Mapping[str, float], merges: bool):
        prefixes = {
            piece[:length] for piece in scores for length in range(1, len(piece) + 1)
        }
        self.texts = [
            "",
            "",
            *sorted(prefixes, key=lambda prefix: (len(prefix), prefix)),
        ]
        self._lengths = np.array([0, 1, *map(len, self.texts[2:])])
        if self._lengths[-1] > MAX_PIECE_LENGTH:
            raise ValueError(f"pieces may have {MAX_PIECE_LENGTH} characters at most")
        node_ids = {text: node for node, text in enumerate(self.texts)} | {"": ROOT}
        edges = np.array(
            [
                node_ids[text[:-1]] << _SYMBOL_BITS | ord(text[-1])
                for text in self.texts[2:]
            ],
            np.int64,
        )
        self._children = pd.Index([-2, -1, *edges])
        self._child = dict(zip(edges.tolist(), count(2)))
        self._goes_on = np.isin(np.arange(len(self.texts)), edges >> _SYMBOL_BITS)
        self._own_scores = np.array([scores.get(text, -np.inf) for text in self.texts])
        is_unknown = (self._lengths == 1) & (self._own_scores == -np.inf)
        self._own_scores[is_unknown] = min(scores.values(), default=0) - UNKNOWN_PENALTY
        self._is_piece = self._own_scores > -np.inf
        self._ranks = scores if merges else None
        self._pair_scores: dict[int, float] = {}

    def segment(self, columns: Iterable[np.ndarray]) -> Iterator[Commit]:
        """Yield the pieces on each lane's best path. Each column holds the next code point of every lane.

        Lanes must be sorted longest first, so columns never grow. The window spans at most the longest piece
        length. Each time it advances by that length, backpointers are traced from the start of every partial
        match. Pieces before the point where a lane's paths converge are committed and dropped from the buffer.
        """
        window, backpointers = None, {}
        for pos, symbols in enumerate(columns, 1):
            window = window or Window.opening(
                np.zeros(len(symbols)), np.full(len(symbols), ROOT)
            )
            window, backpointers[pos] = self._extend(
                window.where(window.lane < len(symbols)), symbols
            )
            if pos % self._lengths[-1] == 0:
                active_bits = np.zeros(len(symbols), np.int64)
                np.add.at(active_bits, window.lane, 1 << self._lengths[window.node])
                yield from self._commit(backpointers, active_bits)
        yield from self._commit(backpointers, np.zeros(0, np.int64))

    def segment_alone(self, symbols: np.ndarray) -> Iterator[tuple[int, int]]:
        """Scalar `segment` for one very long lane, where vectorization does not help. Yields (end offset, piece)."""
        lengths, is_piece, has_children = map(
            memoryview, (self._lengths, self._is_piece, self._goes_on)
        )
        window, backpointers = [(ROOT, 0.0, ROOT)], {}
        for pos, symbol in enumerate(map(int, symbols), 1):
            extended = [
                (
                    self._child.get(
                        node << _SYMBOL_BITS | symbol, ROOT if node else UNKNOWN
                    ),
                    score,
                    prev,
                )
                for node, score, prev in window
            ]
            candidates = (
                (score + self._step(prev, node), node)
                for node, score, prev in extended
                if is_piece[node]
            )
            best, backpointers[pos] = max(candidates)
            window = [
                *(entry for entry in extended if entry[0] and has_children[entry[0]]),
                (ROOT, best, backpointers[pos]),
            ]
            if pos % lengths[-1] == 0 or pos == len(symbols):
                boundaries = (
                    {pos - lengths[node] for node, _, _ in window}
                    if pos < len(symbols)
                    else {pos}
                )
                while len(boundaries) > 1:
                    boundaries.remove(end := max(boundaries))
                    boundaries.add(end - lengths[backpointers[end]])
                end = convergence_pos = boundaries.pop()
                while end in backpointers:
                    yield end, backpointers[end]
                    end -= lengths[backpointers[end]]
                for committed_pos in range(end + 1, convergence_pos + 1):
                    del backpointers[committed_pos]

    def _extend(self, window: Window, symbols: np.ndarray) -> tuple[Window, np.ndarray]:
        """Return the window advanced by one character, and each lane's best last piece (the longest on a tie)."""
        nodes = self._children.get_indexer(
            window.node << _SYMBOL_BITS | symbols[window.lane]
        )
        nodes[(nodes < 0) & (window.node == ROOT)] = UNKNOWN
        window = window._replace(node=nodes).where(nodes > ROOT)
        candidates = window.where(self._is_piece[window.node])
        path_scores = candidates.score + self._step_scores(
            candidates.previous, candidates.node
        )
        scores = np.full(len(symbols), -np.inf)
        pieces = np.full(len(symbols), ROOT)
        np.maximum.at(scores, candidates.lane, path_scores)
        np.maximum.at(
            pieces,
            candidates.lane,
            candidates.node * (path_scores == scores[candidates.lane]),
        )
        field_pairs = zip(
            window.where(self._goes_on[window.node]), Window.opening(scores, pieces)
        )
        return Window(*map(np.concatenate, field_pairs)), pieces

    def _commit(
        self, backpointers: dict[int, np.ndarray], active_bits: np.ndarray
    ) -> Iterator[Commit]:
        """Backtrack through `backpointers` (the best last pieces by position) and yield the finalized pieces.

        Bit k of `active_bits` marks an active path k positions further back.
        """
        commits, first_pending_pos = [], np.inf
        for pos, pieces in reversed(backpointers.items()):
            # A lane that ends at this position has exactly one active path.
            active_bits = np.append(
                active_bits, np.ones(len(pieces) - len(active_bits), np.int64)
            )
            on_path = (active_bits & 1 == 1) & (pieces != ROOT)
            converged_lanes = np.flatnonzero(on_path & (active_bits == 1))
            first_pending_pos = pos if (active_bits > 1).any() else first_pending_pos
            active_bits = (active_bits | on_path << self._lengths[pieces]) >> 1
            commits.append(Commit(pos, converged_lanes, pieces[converged_lanes]))
            pieces[converged_lanes] = ROOT
        for commit in reversed(commits):
            if commit.place < first_pending_pos:
                del backpointers[commit.place]
            yield commit

    def _step_scores(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        if self._ranks is None:
            return self._own_scores[pieces]
        codes, pair_keys = pd.factorize(prev_pieces * len(self.texts) + pieces)
        scores = np.array(list(map(self._pair_scores.get, pair_keys.tolist())), float)
        cache_misses = np.flatnonzero(np.isnan(scores))
        scores[cache_misses] = list(
            map(self._score_pair, pair_keys[cache_misses].tolist())
        )
        return scores[codes]

    def _step(self, prev_piece: int, piece: int) -> float:
        if self._ranks is None:
            return self._own_scores[piece]
        pair_key = prev_piece * len(self.texts) + piece
        return (
            self._pair_scores[pair_key]
            if pair_key in self._pair_scores
            else self._score_pair(pair_key)
        )

    def _score_pair(self, pair_key: int) -> float:
        """Return 0 if BPE re-encodes two adjacent pieces as the same pair, else -inf, and cache the result.

        The highest-priority merge is applied first, the leftmost on a tie.
        """
        pair_texts = [
            self.texts[node]
            for node in divmod(pair_key, len(self.texts))
            if node > UNKNOWN
        ]
        parts = list("".join(pair_texts))
        while (
            max(
                ranks := [self._ranks.get(a + b, -np.inf) for a, b in pairwise(parts)],
                default=-np.inf,
            )
            > -np.inf
        ):
            pos = ranks.index(max(ranks))
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        if len(self._pair_scores) == _MAX_CACHED_PAIRS:
            self._pair_scores = {}
        return self._pair_scores.setdefault(
            pair_key, 0.0 if parts == pair_texts else -np.inf
        )
