"""Ragged arrays: batches of variable-length sequences stored in one flat NumPy array."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from seekframe.functions.arrays import mark_run_starts, slice_bounds


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Offsets start at zero."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Ragged:
        """Split ``values`` into sequences of the given lengths."""
        offsets = np.zeros(len(lengths) + 1, np.int64)
        np.cumsum(lengths, out=offsets[1:])
        return cls(values, offsets)

    @classmethod
    def of_bytes(cls, texts: pa.Array | pa.ChunkedArray) -> Ragged:
        """Create byte sequences from an Arrow string or binary array. Nulls become empty sequences."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> Ragged:
        """Create sequences from a numeric Arrow list array. Null lists become empty sequences."""
        if isinstance(lists, pa.ChunkedArray):
            lists = lists.combine_chunks()
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls.of_lengths(lists.flatten().to_numpy(zero_copy_only=False), lengths)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each sequence in ``values``."""
        return self.offsets[:-1]

    @property
    def ends(self) -> np.ndarray:
        """The exclusive end offset of each sequence in ``values``."""
        return self.offsets[1:]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the sequence index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def owner_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the sequence index for each of the given positions in ``values``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def remaining(self) -> np.ndarray:
        """Return the number of values from each position to the end of its sequence, inclusive."""
        return np.repeat(self.ends, self.lengths) - np.arange(self.offsets[-1])

    def with_values(self, values: np.ndarray | pa.Array) -> Ragged:
        """Return a ragged array with the same offsets and new values."""
        return Ragged(values, self.offsets)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum a numeric or boolean array, aligned with ``self.values``, within each sequence."""
        non_empty = self.lengths > 0
        totals = np.zeros(
            len(self), np.float64 if values.dtype.kind == "f" else np.int64
        )
        totals[non_empty] = np.add.reduceat(
            values, self.starts[non_empty], dtype=totals.dtype
        )
        return totals

    def take(self, rows: np.ndarray) -> Ragged:
        """Select sequences by index, in the given order."""
        lengths = self.lengths[rows]
        return Ragged.of_lengths(
            self.values[ranges(self.starts[rows], lengths)], lengths
        )

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter the values within each sequence by a boolean mask."""
        return Ragged.of_lengths(self.values[mask], self.sums(mask))

    def slices(self, size: int) -> Iterator[Ragged]:
        """Yield batches of consecutive whole sequences with about ``size`` values each."""
        for start, stop in slice_bounds(self.lengths, size):
            offsets = self.offsets[start : stop + 1]
            yield Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_binary(self) -> pa.Array:
        """Convert byte sequences to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        """Convert the sequences to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    ends = np.cumsum(lengths, dtype=np.int64)
    positions = np.repeat(starts - (ends - lengths), lengths)
    positions += np.arange(len(positions))
    return positions


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort an array of non-negative integers."""
    position_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + position_bits > 63:
        return np.argsort(keys, kind="stable")
    # Sorting packed (key, position) integers is several times faster than argsort.
    packed = keys.astype(np.int64) << position_bits
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= (1 << position_bits) - 1
    return packed


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-negative keys as dense, ascending codes. Return each key's code and each code's first index."""
    order = stable_argsort(keys)
    return _numbered(order, mark_run_starts(keys[order]))


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``factorize_keys``, but for uniformly distributed 64-bit hashes."""
    # Sorting by the high bits alone is much faster and leaves very little work for the exact sort.
    order = stable_argsort(hashes >> (len(hashes).bit_length() + 1))
    nearly_sorted = hashes[order]
    exact_order = np.argsort(nearly_sorted, kind="stable")
    return _numbered(order[exact_order], mark_run_starts(nearly_sorted[exact_order]))


def _numbered(
    order: np.ndarray, is_run_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    codes = np.empty(len(order), np.int64)
    codes[order] = np.cumsum(is_run_start) - 1
    return codes, order[is_run_start]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]
