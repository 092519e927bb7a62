"""Split batches of UTF-8 text into words and cache computations per distinct word."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from seekframe.llm.ragged import Ragged

# A task clears its word cache once the cached words and results exceed this size.
MEMO_BYTES = 24 << 20


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching a regex character class to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
# ASCII letters and digits, plus all non-ASCII bytes.
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def in_byte_class(data: np.ndarray, class_table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a ``byte_class``."""
    return np.frombuffer(bytearray(data).translate(class_table), bool)


class Words(NamedTuple):
    """Dictionary-encoded words: the ``vocabulary`` indices for each text and the starting byte offset of each word."""

    ids: Ragged
    vocabulary: pa.Array
    positions: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word that is stable across tasks."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, to_bytes_list(self.vocabulary)),
            np.uint64,
            len(self.vocabulary),
        )


def to_bytes_list(binary_array: pa.Array) -> list[bytes]:
    """Convert an Arrow binary array to a list of Python bytes."""
    return binary_array.to_numpy(zero_copy_only=False).tolist()


def split_words(
    texts: Ragged, word_bytes: bytes = NOT_SPACE, lower: bool = True
) -> Words:
    """Split each text into maximal runs of ``word_bytes``, lowercasing ASCII letters if ``lower`` is set."""
    data = (
        np.frombuffer(texts.values.tobytes().lower(), np.uint8)
        if lower
        else texts.values
    )
    in_word = in_byte_class(data, word_bytes)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    encoded = (
        Ragged.of_lengths(data[in_word], ends - starts).to_binary().dictionary_encode()
    )
    ids = Ragged(
        encoded.indices.to_numpy().astype(np.int64),
        np.searchsorted(starts, texts.offsets),
    )
    return Words(ids, encoded.dictionary, starts)


def split_before(texts: Ragged, split_mask: np.ndarray) -> Ragged:
    """Split texts before each byte set in ``split_mask``. The result's values are the segments, as Arrow binaries."""
    boundaries = np.append(split_mask, True)
    boundaries[texts.offsets] = True
    boundaries = np.flatnonzero(boundaries)
    return Ragged(
        Ragged(texts.values, boundaries).to_binary(),
        np.searchsorted(boundaries, texts.offsets),
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to 64-bit values, so that every input bit affects every output bit."""
    mixed = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


class WordCache:
    """Memoizes a vectorized function of words within a task."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._forget()

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_binary())
        self._results = self._compute(self._known)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the result for each word, computing only the cache misses."""
        if self._known.nbytes + self._results.nbytes > MEMO_BYTES:
            self._forget()
        num_cached = len(self._known)
        encoded = pa.concat_arrays([self._known, words]).dictionary_encode()
        self._known = encoded.dictionary
        self._results = pa.concat_arrays(
            [self._results, self._compute(self._known[num_cached:])]
        )
        return self._results.take(encoded.indices[num_cached:])
