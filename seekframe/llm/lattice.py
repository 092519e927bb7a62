"""Find the best path through a lattice of subword pieces by relaxing its edges from left to right.

* For a unigram model, each position keeps the incoming edge on the highest-scoring path (Viterbi decoding).
* For a BPE model, each position keeps the one incoming edge that is *compatible* with the edge kept at its start,
  meaning that BPE encodes their concatenated text as exactly those two pieces. A path is the BPE encoding if and only
  if all adjacent pieces are compatible.

Positions that no edge spans split the lattice into independent segments, which are relaxed together in vectorized steps.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from seekframe.functions.arrays import mark_run_starts
from seekframe.llm.piece_model import NORMAL, PieceModel
from seekframe.llm.ragged import stable_argsort

# Number of slots in each task's pair compatibility cache. A prime size distributes the keys evenly.
REMEMBERED_PAIRS = 1_000_003
# A unigram model scores unknown text as the lowest piece score minus this penalty.
UNKNOWN_PENALTY = 10


class Lattice:
    """A lattice over a text of ``length``. Each edge begins at its entry in ``starts`` and spans its piece's size."""

    def __init__(
        self, starts: np.ndarray, pieces: np.ndarray, sizes: np.ndarray, length: int
    ):
        ends = starts + sizes[pieces]
        self.sizes, self.positions = sizes, length + 1
        self._is_cut = (
            np.cumsum(
                np.bincount(starts + 1, None, length + 1)
                - np.bincount(ends, None, length + 1)
            )
            == 0
        )
        depths = (
            ends - np.maximum.accumulate(np.arange(length + 1) * self._is_cut)[starts]
        )
        order = stable_argsort(depths)
        # Map segment starts to position 0, so that every segment begins from the initial state.
        self._edges = (
            np.where(self._is_cut[starts], 0, starts)[order],
            ends[order],
            pieces[order],
        )
        self._borders = np.append(
            np.flatnonzero(mark_run_starts(depths[order])), len(order)
        )

    def steps(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the edges as (starts, ends, pieces), grouped by ascending end offset within their segment."""
        starts, ends, pieces = self._edges
        return (
            (starts[low:high], ends[low:high], pieces[low:high])
            for low, high in pairwise(self._borders)
        )

    def path(self, last_piece: np.ndarray) -> np.ndarray:
        """Backtrack through the piece selected at each position, and return the end positions of the path's edges."""
        is_end = np.zeros(self.positions, bool)
        cursors = np.flatnonzero(self._is_cut)[1:]
        while len(cursors):
            is_end[cursors] = True
            cursors = cursors - self.sizes[last_piece[cursors]]
            cursors = cursors[~self._is_cut[cursors]]
        return np.flatnonzero(is_end)


class UnigramRule:
    """Edge selection for a unigram model. Ties in total score go to the longest edge."""

    def __init__(self, model: PieceModel):
        self._scores = np.array(model.scores)
        self._scores[model.unknown_id] = self._scores.min() - UNKNOWN_PENALTY

    def relax(self, lattice: Lattice) -> np.ndarray:
        """Return the ID of the selected piece ending at each position."""
        best_scores = np.append(0, np.full(lattice.positions - 1, -np.inf))
        best_keys = np.zeros(lattice.positions, np.int64)
        for starts, ends, pieces in lattice.steps():
            totals = best_scores[starts] + self._scores[pieces]
            np.maximum.at(best_scores, ends, totals)
            np.maximum.at(
                best_keys,
                ends,
                (totals == best_scores[ends])
                * (lattice.sizes[pieces] * len(self._scores) + pieces),
            )
        return best_keys % len(self._scores)


def _merge_steps(
    text: str, scores: dict[str, float]
) -> Iterator[tuple[list[str], float]]:
    """Yield the symbols before each BPE merge with that merge's score, then the final symbols with ``-inf``."""
    symbols = list(text)
    while True:
        pair_scores = [
            scores.get(left + right, -math.inf) for left, right in pairwise(symbols)
        ]
        yield symbols, (best_score := max(pair_scores, default=-math.inf))
        if best_score == -math.inf:
            return
        idx = pair_scores.index(best_score)
        symbols = [*symbols[:idx], symbols[idx] + symbols[idx + 1], *symbols[idx + 2 :]]


class BpeRule:
    """Edge selection for a BPE model. Precomputes each piece's merges and its first and last symbols at each step."""

    def __init__(self, model: PieceModel):
        ids = {
            model.surfaces[piece].decode(): piece
            for piece in model.ids_of(NORMAL).tolist()
        }
        scores = {text: model.scores[piece] for text, piece in ids.items()}
        self._size = len(model.surfaces)
        self._unknown = model.unknown_id
        self._verdicts = None
        self._next_score = np.full(
            (self._size, max(map(len, ids))), -np.inf, np.float32
        )
        self._first, self._last = np.full(
            (2, *self._next_score.shape), self._unknown, np.int32
        )
        self._is_reachable = np.ones(self._size, bool)
        merges = {self._size**2: -math.inf}
        for text, piece in ids.items():
            for step, (symbols, score) in enumerate(_merge_steps(text, scores)):
                self._first[piece, step], self._last[piece, step] = (
                    ids[symbols[0]],
                    ids[symbols[-1]],
                )
                self._next_score[piece, step], self._is_reachable[piece] = (
                    score,
                    len(symbols) == 1,
                )
            splits = (
                (ids.get(text[:i]), ids.get(text[i:])) for i in range(1, len(text))
            )
            merges |= {
                left * self._size + right: scores[text]
                for left, right in splits
                if None not in (left, right)
            }
        self._pairs, self._pair_scores = map(
            np.array, zip(*sorted(merges.items()), strict=True)
        )

    def relax(self, lattice: Lattice) -> np.ndarray:
        """Return the ID of the selected piece ending at each position."""
        last_piece = np.full(lattice.positions, self._unknown)
        for starts, ends, pieces in lattice.steps():
            compatible = np.flatnonzero(
                self._remembered_fit(last_piece[starts] * self._size + pieces)
            )
            last_piece[ends[compatible]] = pieces[compatible]
        return last_piece

    def _remembered_fit(self, pairs: np.ndarray) -> np.ndarray:
        """Memoize ``_fit`` in a direct-mapped cache. Each slot holds ``2 * pair_key + is_compatible``."""
        if self._verdicts is None:
            self._verdicts = np.full(REMEMBERED_PAIRS, -1)
        entries = self._verdicts[pairs % REMEMBERED_PAIRS]
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            new_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            self._verdicts[new_pairs % REMEMBERED_PAIRS] = new_entries = (
                2 * new_pairs + self._fit(*np.divmod(new_pairs, self._size))
            )
            entries[misses] = new_entries[inverse]
        return entries & 1

    def _fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of pieces is compatible.

        Replays both pieces' merges, highest score first and leftmost on ties. A pair is incompatible if a merge across
        the boundary between them would take priority.
        """
        is_compatible = self._is_reachable[left] & self._is_reachable[right]
        active, (left_step, right_step) = np.arange(len(left)), np.zeros(
            (2, len(left)), np.int64
        )
        while len(active):
            left_idx = (left[active], left_step[active])
            right_idx = (right[active], right_step[active])
            boundary_pair = (
                self._last[left_idx] * np.int64(self._size) + self._first[right_idx]
            )
            pair_idx = self._pairs.searchsorted(boundary_pair)
            boundary_score = np.where(
                self._pairs[pair_idx] == boundary_pair,
                self._pair_scores[pair_idx],
                -np.inf,
            )
            left_score = self._next_score[left_idx]
            right_score = self._next_score[right_idx]
            is_compatible[
                active[(boundary_score > left_score) & (boundary_score >= right_score)]
            ] = False
            left_step[active] += left_score >= right_score
            right_step[active] += left_score < right_score
            active = active[
                is_compatible[active] & (np.maximum(left_score, right_score) > -np.inf)
            ]
        return is_compatible
