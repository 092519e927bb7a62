"""A run-length Burrows-Wheeler index (r-index) for computing matching statistics.

See Gagie, Navarro and Prezza, "Fully Functional Suffix Trees and Optimal Text Searching in BWT-Runs Bounded Space"
(2020), and Boucher et al., "PHONI: Streamed Matching Statistics with Multi-Genome References" (2021).
"""

from __future__ import annotations

from itertools import count

import numpy as np

from seekframe.functions.arrays import mark_run_starts
from seekframe.llm.ragged import Ragged, ranges, stable_argsort
from seekframe.llm.suffix_array import common_prefix_lengths, sort_suffixes

# Most matches converge on a text position within a few steps, after which a direct comparison with the text pays off.
_FIRST_COMPARISON, _STEPS_PER_COMPARISON = 4, 12


class RunIndex:
    """An index over sequences of positive 32-bit integers. The suffix array is sampled only at BWT run boundaries."""

    def __init__(self, sequences: Ragged):
        ends = np.append(sequences.starts[1:], len(sequences.values))
        self._text = np.insert(sequences.values.astype(np.int32, copy=False), ends, 0)
        suffixes = sort_suffixes(self._text)
        bwt = self._text[suffixes - 1]
        run_starts = np.flatnonzero(mark_run_starts(bwt))
        run_lengths = np.diff(run_starts, append=len(bwt))

        symbol_order = stable_argsort(bwt[run_starts])
        run_starts = run_starts[symbol_order]
        run_lengths = run_lengths[symbol_order]
        self._symbols = bwt[run_starts]
        self._keys = self._symbols * np.int64(len(self._text)) + run_starts
        # Runs sorted by symbol are contiguous in the first column, which gives the last-to-first (LF) mapping.
        self._mapped_rows = np.append(0, np.cumsum(run_lengths)).astype(np.int32)
        self._first_samples = suffixes[run_starts]
        self._last_samples = suffixes[run_starts + run_lengths - 1]

    @property
    def runs(self) -> int:
        """The number of BWT runs. The index size scales with this number."""
        return len(self._keys)

    def matching_statistics(self, patterns: Ragged, at_least: int = 0) -> np.ndarray:
        """For each position of each pattern, return the length of the longest indexed substring that starts there.

        All patterns are scanned together, from right to left. Once a pattern can no longer produce a match of
        ``at_least`` symbols, its remaining positions are skipped and left at zero.
        """
        match_lengths = np.zeros(len(patterns.values), np.int32)
        starts, remaining = patterns.starts, patterns.lengths
        row, length = np.zeros((2, len(patterns)), np.int64)
        position = np.full(len(patterns), len(self._text) - 1)
        for step in count(1):
            if not len(
                active := np.flatnonzero(remaining >= np.maximum(at_least - length, 1))
            ):
                break
            if len(active) < len(remaining):
                starts, remaining, row, position, length = (
                    arr[active] for arr in (starts, remaining, row, position, length)
                )
            remaining -= 1
            cursor = starts + remaining
            row, position, length = self._prepend(
                patterns.values[cursor], row, position, length
            )
            match_lengths[cursor] = length
            if step % _STEPS_PER_COMPARISON == _FIRST_COMPARISON:
                # Fast path: if the text matches a pattern back to its start, each further step would just add one.
                done = self._agreeing_to_start(
                    patterns.values, starts, remaining, position
                )
                skipped = ranges(starts[done], remaining[done])
                match_lengths[skipped], remaining[done] = (
                    np.repeat(cursor[done] + length[done], remaining[done]) - skipped,
                    0,
                )
        return match_lengths

    def _agreeing_to_start(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        remaining: np.ndarray,
        position: np.ndarray,
    ) -> np.ndarray:
        """Return the indices of patterns whose first ``remaining`` symbols equal the text just before ``position``."""
        text_starts = position - remaining
        candidates = np.flatnonzero(
            (remaining > 0)
            & (text_starts >= 0)
            & (self._text.take(text_starts, mode="clip") == symbols[starts])
        )
        indices = Ragged.of_lengths(
            ranges(starts[candidates], remaining[candidates]), remaining[candidates]
        )
        is_equal = (
            symbols[indices.values]
            == self._text[
                indices.values
                + np.repeat((text_starts - starts)[candidates], remaining[candidates])
            ]
        )
        return candidates[np.logical_and.reduceat(is_equal, indices.starts)]

    def _prepend(
        self,
        symbol: np.ndarray,
        row: np.ndarray,
        position: np.ndarray,
        length: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Extend each match, given as a BWT row, text position and length, by one symbol to the left."""
        key = symbol * np.int64(len(self._text)) + row
        run = self._keys.searchsorted(key, "right") - 1
        row = key - self._keys[run] + self._mapped_rows[run]
        mismatched = np.flatnonzero(row >= self._mapped_rows[1:][run])
        if not len(mismatched):
            return row, position - 1, length + 1

        # On a mismatch, continue from the run boundary above or below with the longer common prefix (LCP).
        above = run[mismatched]
        target = symbol[mismatched]
        match_pos = position[mismatched]
        match_len = length[mismatched]
        below = np.minimum(above + 1, self.runs - 1)
        samples = np.concatenate(
            [self._last_samples[above], self._first_samples[below]]
        )
        limits = np.concatenate(
            [
                np.where(self._symbols[side] == target, match_len, -1)
                for side in (above, below)
            ]
        )
        lcp = common_prefix_lengths(
            self._text, np.append(match_pos, match_pos), self._text, samples, limits
        )
        lcp_above, lcp_below = lcp.reshape(2, -1)
        use_above = lcp_above >= lcp_below
        row[mismatched] = self._mapped_rows[above + 1] - use_above
        position[mismatched], length[mismatched] = np.where(
            use_above, *samples.reshape(2, -1)
        ), np.maximum(lcp_above, lcp_below)
        # If the symbol is not in the index, restart the match at row 0, which corresponds to the last text position.
        missing = mismatched[length[mismatched] < 0]
        row[missing], position[missing] = 0, len(self._text)
        return row, position - 1, length + 1
