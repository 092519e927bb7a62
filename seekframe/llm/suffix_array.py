"""Suffix arrays over the integer symbols of a corpus slice, with vectorized multi-pattern search."""

from __future__ import annotations

import numpy as np

from seekframe.functions.arrays import mark_run_starts
from seekframe.llm.ragged import Ragged, ranges, stable_argsort

# The maximum number of symbols compared in one step of ``common_prefix_lengths``.
COMPARISON_BATCH_SIZE = 1 << 18


def sort_suffixes(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order, using prefix doubling.

    Symbols must be non-negative. If ``depth`` is set, suffixes that share a prefix of that length may be in any order.
    """
    size = len(symbols)
    symbol_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    prefix_len = max(1, min(size, (63 - size.bit_length()) // symbol_bits))
    positive_symbols = symbols + np.int32(1)
    keys = positive_symbols.astype(np.int64)
    for shift in range(1, prefix_len):
        keys <<= symbol_bits
        keys[: size - shift] |= positive_symbols[shift:]

    order = stable_argsort(keys)
    rows = np.arange(size, dtype=np.int32)
    suffixes = order
    keys = keys[order]
    rank = np.zeros(size + 1, np.int32)
    while depth is None or prefix_len < depth:
        is_run_start = mark_run_starts(keys)
        if not len(tied := np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))):
            break
        rank[suffixes] = np.maximum.accumulate(rows * is_run_start) + 1
        rows, suffixes = rows[tied], suffixes[tied]
        keys = rank[suffixes] * np.int64(size + 1) + rank.take(
            suffixes + prefix_len, mode="clip"
        )
        key_order = stable_argsort(keys)
        suffixes = suffixes[key_order]
        keys = keys[key_order]
        prefix_len = 2 * prefix_len
        order[rows] = suffixes
    return order


def common_prefix_lengths(
    left: np.ndarray,
    left_pos: np.ndarray,
    right: np.ndarray,
    right_pos: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Return the longest common prefix (LCP) length for each pair of positions in two arrays.

    Lengths are capped at ``limits``, which must not extend past the end of either array.
    """
    lengths = np.zeros(len(limits), np.int64)
    active = np.flatnonzero(limits > 0)
    compared = 0
    while len(active):
        # Most pairs mismatch immediately. The rest are compared in exponentially growing chunks.
        width = max(1, min(2 * compared - 1, COMPARISON_BATCH_SIZE // len(active)))
        offsets = (
            compared if width == 1 else np.arange(compared, compared + width)[:, None]
        )
        is_equal = left.take(left_pos[active] + offsets, mode="clip") == right.take(
            right_pos[active] + offsets, mode="clip"
        )
        matched = (
            is_equal if width == 1 else np.logical_and.accumulate(is_equal).sum(axis=0)
        )
        lengths[active] += matched
        compared += width
        active = active[(matched == width) & (compared < limits[active])]
    return np.minimum(lengths, limits)


class SuffixArray:
    """A suffix array that supports searching for patterns of at most ``depth`` symbols."""

    def __init__(self, symbols: np.ndarray, depth: int | None = None):
        self.order = sort_suffixes(symbols, depth)
        self._text = np.append(symbols.astype(np.int32), np.int32(-1))

    def longest_matches(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """For each pattern ``symbols[start:start + length]``, return the length of its longest prefix in the text."""
        return self._bisect(symbols, starts, lengths, after_matches=False)[1]

    def find(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each pattern, return the first matching row of ``order`` and the number of matching rows."""
        first_rows, match_lengths = self._bisect(
            symbols, starts, lengths, after_matches=False
        )
        found = np.flatnonzero(match_lengths == lengths)
        counts = np.zeros(len(starts), np.int64)
        counts[found] = (
            self._bisect(symbols, starts[found], lengths[found], after_matches=True)[0]
            - first_rows[found]
        )
        return first_rows, counts

    def positions(self, first_rows: np.ndarray, counts: np.ndarray) -> Ragged:
        """Convert the row ranges returned by ``find`` to text positions, grouped by pattern."""
        return Ragged.of_lengths(self.order[ranges(first_rows, counts)], counts)

    def _bisect(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        after_matches: bool,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pattern's insertion point among the suffixes, and its maximum LCP with an adjacent suffix."""
        low, lcp_low, lcp_high = np.zeros((3, len(starts)), np.int64)
        high = np.full(len(starts), len(self.order))
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            text_pos = self.order[mid]
            start = starts[active]
            length = lengths[active]
            lcp = np.minimum(lcp_low[active], lcp_high[active])
            limits = np.minimum(length, len(self.order) - text_pos) - lcp
            lcp += common_prefix_lengths(
                self._text, text_pos + lcp, symbols, start + lcp, limits
            )
            is_smaller = self._text[text_pos + lcp] < symbols.take(
                start + lcp, mode="clip"
            )
            go_right = np.where(lcp == length, after_matches, is_smaller)
            low[active[go_right]], lcp_low[active[go_right]] = (
                mid[go_right] + 1,
                lcp[go_right],
            )
            high[active[~go_right]], lcp_high[active[~go_right]] = (
                mid[~go_right],
                lcp[~go_right],
            )
        return low, np.maximum(lcp_low, lcp_high)
