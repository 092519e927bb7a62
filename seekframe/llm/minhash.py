"""Shingling, MinHash signatures, and pairwise similarity checks that run within a single task."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

from seekframe.functions.arrays import to_binary_array, to_byte_matrix, mark_run_starts
from seekframe.llm.batches import Columns
from seekframe.llm.ragged import Ragged, ranges, slice_bounds
from seekframe.llm.words import mix_hashes, split_words

PAIR_BATCH_SIZE = 4096
# False negative rate of the signature filter for two sets whose similarity is exactly at the threshold.
SIGNATURE_MISS_RATE = 1e-9
# Size of the parity bitmap. Each shingle toggles one bit.
PARITY_BITS = 2048
_BITSET_WORDS_PER_BATCH = 1 << 18


def _pairs(sides: Ragged) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs from each cell's sorted sides: side -1 pairs with side 1, and side 0 with itself."""
    indices = np.arange(len(sides.values))
    first_partner = np.maximum(
        indices + 1,
        np.repeat(sides.starts + sides.sums(sides.values < 0), sides.lengths),
    )
    counts = (indices + sides.remaining() - first_partner) * (sides.values <= 0)
    for start, end in slice_bounds(counts, PAIR_BATCH_SIZE):
        yield np.repeat(indices[start:end], counts[start:end]), ranges(
            first_partner[start:end], counts[start:end]
        )


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH over shingles of ``shingle_words`` words, with a minimum Jaccard similarity of ``threshold_percent``.

    Two texts are candidates if all ``rows`` MinHash values match in at least one of the ``bands``. With the defaults,
    the false negative rate is 3e-6 at a similarity of 0.8, and 7e-9 at 0.85.
    """

    threshold_percent: int = 80
    shingle_words: int = 5
    bands: int = 32
    rows: int = 5
    seed: int = 1

    def shingle_sets(self, texts: Ragged) -> Ragged:
        """Return each text's distinct shingles as sorted 64-bit hashes. A text with too few words is one shingle."""
        words = split_words(texts)
        counts = np.maximum(
            words.ids.lengths - self.shingle_words + 1, words.ids.lengths > 0
        )
        starts = ranges(words.ids.starts, counts)
        remaining = words.ids.remaining()
        word_hashes = np.pad(
            words.vocabulary_hashes()[words.ids.values], (0, self.shingle_words)
        )
        hashes = np.zeros(len(remaining), np.uint64)
        for offset in range(self.shingle_words):
            hashes = mix_hashes(
                hashes + word_hashes[offset:][: len(hashes)] * (offset < remaining)
            )
        shingles = Ragged.of_lengths(hashes[starts], counts)
        for row in range(len(shingles)):
            shingles[row].sort()
        return shingles.where(mark_run_starts(shingles.values, shingles.owners()))

    def sketch(self, texts: Ragged) -> Columns:
        """Compute the size, 128-bit ``digest``, ``parity`` bitmap and ``signature`` of each text's shingle set.

        The hash functions are Dietzfelbinger's strongly universal ``(a * x + b) mod 2**64 div 2**32``.
        """
        sets = self.shingle_sets(texts)
        num_hashes = self.bands * self.rows
        coeffs = mix_hashes(
            mix_hashes(np.arange(1, 2 * num_hashes + 1, dtype=np.uint64))
            + np.uint64(self.seed)
        ).reshape(-1, 2)
        non_empty = sets.lengths > 0
        keys = sets.values >> 32
        signatures = np.zeros((len(sets), num_hashes), np.uint32)
        hashed = np.empty_like(keys)
        for column, (multiplier, offset) in enumerate(coeffs):
            np.add(np.multiply(keys, multiplier, out=hashed), offset, out=hashed)
            signatures[non_empty, column] = (
                np.minimum.reduceat(hashed, sets.starts[non_empty]) >> 32
            )
        parity = np.zeros((len(sets), PARITY_BITS // 64), np.uint64)
        word_indices = sets.owners() * parity.shape[1] + (
            sets.values % PARITY_BITS // 64
        ).astype(np.int64)
        np.bitwise_xor.at(
            parity.ravel(), word_indices, np.uint64(1) << sets.values % 64
        )
        return {
            "n_shingles": sets.lengths,
            "digest": pa.array(
                [xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))]
            ),
            "parity": to_binary_array(parity),
            "signature": to_binary_array(signatures),
        }

    @property
    def min_agreement(self) -> int:
        """Minimum number of matching signature values, derived from the binomial tail at the threshold."""
        num_hashes = self.bands * self.rows
        p = self.threshold_percent / 100
        pmf = (
            math.comb(num_hashes, k) * p**k * (1 - p) ** (num_hashes - k)
            for k in range(num_hashes)
        )
        return sum(cdf <= SIGNATURE_MISS_RATE for cdf in accumulate(pmf))

    def verified_pairs(
        self, cells: pa.ListArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of the member pairs that pass the sketch filters.

        The size difference and the Hamming distance of the parity bitmaps are both lower bounds on the symmetric
        difference of two sets, which prunes most pairs with no false negatives. The rest need enough matching signature
        values. A pair is also skipped if it is in the same ``component``, or matches in a band before the cell's ``band``.
        """
        members = cells.flatten()
        min_matches = self.min_agreement
        threshold = self.threshold_percent
        component, band, size = (
            members.field(name).to_numpy()
            for name in ("component", "band", "n_shingles")
        )
        parity = to_byte_matrix(members.field("parity"), PARITY_BITS // 8).view(
            np.uint64
        )
        signatures = to_byte_matrix(
            members.field("signature"), 4 * self.bands * self.rows
        ).view(np.uint32)
        signatures = np.ascontiguousarray(
            signatures.reshape(-1, self.bands, self.rows).transpose(0, 2, 1)
        )
        for left, right in _pairs(
            Ragged.of_lengths(
                members.field("side").to_numpy(), cells.value_lengths().to_numpy()
            )
        ):
            hamming_distance = np.bitwise_count(parity[left] ^ parity[right]).sum(
                axis=1, dtype=np.int64
            )
            min_difference = np.maximum(hamming_distance, abs(size[left] - size[right]))
            is_candidate = (100 + threshold) * min_difference <= (100 - threshold) * (
                size[left] + size[right]
            )
            is_candidate &= component[left] != component[right]
            left = left[is_candidate]
            right = right[is_candidate]
            matches = signatures[left] == signatures[right]
            passed = (matches.sum(axis=(1, 2)) >= min_matches) & (
                matches.all(axis=1).argmax(axis=1) >= band[left]
            )
            yield left[passed], right[passed]

    def are_similar(
        self, sets: Ragged, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Check each pair's exact Jaccard similarity against the threshold, using bitsets of the shared shingles."""
        _, shingle_ids, frequencies = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        is_shared = (frequencies > 1)[shingle_ids]
        bits = (np.cumsum(frequencies > 1) - 1)[shingle_ids[is_shared]].astype(
            np.uint64
        )
        bitsets = np.zeros((len(sets), int(bits.max(initial=0)) // 64 + 1), np.uint64)
        np.bitwise_or.at(
            bitsets, (sets.owners()[is_shared], bits // 64), np.uint64(1) << bits % 64
        )
        overlap = np.empty(len(left), np.int64)
        batch_size = _BITSET_WORDS_PER_BATCH // bitsets.shape[1] + 1
        for start in range(0, len(left), batch_size):
            batch = slice(start, start + batch_size)
            overlap[batch] = np.bitwise_count(
                bitsets[left[batch]] & bitsets[right[batch]]
            ).sum(axis=1)
        return 100 * overlap >= self.threshold_percent * (
            sets.lengths[left] + sets.lengths[right] - overlap
        )
