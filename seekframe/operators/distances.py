"""Distance computation between a block of queries and a block of rows, within a single task.

A single-precision matrix multiplication selects the few candidate pairs. Only those are rescored in
double precision, element by element. A pair's distance is therefore bit-identical in any block and in
the column expression, so equal vectors tie exactly.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from seekframe.functions.arrays import (
    to_binary_array,
    to_byte_matrix,
    as_matrix,
    mark_run_starts,
)
from seekframe.functions.vectors import Metric
from seekframe.operators.block_search import Pairs

# Single precision is safe as long as every squared norm is zero or within this range.
_SAFE_SQUARED_NORM_RANGE = (1e-20, 1e20)
_PAIR_BATCH_SIZE = 256


def _squares(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)


def _is_float32_safe(sq_norms: np.ndarray) -> bool:
    return bool(
        np.all(
            (sq_norms == 0)
            | (
                (_SAFE_SQUARED_NORM_RANGE[0] < sq_norms)
                & (sq_norms < _SAFE_SQUARED_NORM_RANGE[1])
            )
        )
    )


@dataclass(frozen=True)
class VectorBlock:
    """A block of numeric vectors to score against the query vectors in ``query_column``."""

    vectors: np.ndarray
    query_column: str
    metric: Metric
    decimals: int | None

    def estimate(self, queries: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return approximate distances for all pairs, and an error bound per query."""
        query_vectors = self._asked(queries)
        sq_norms = _squares(query_vectors)
        ones = np.ones(len(query_vectors))
        if self.metric == "l2":
            left = np.column_stack([-2 * query_vectors, ones, sq_norms])
            magnitude = sq_norms + self._squares.max(initial=0)
        elif self.metric == "dot":
            left = np.column_stack([-query_vectors, 0 * ones, ones])
            magnitude = 1 + sq_norms + self._squares.max(initial=0)
        else:
            left = np.column_stack(
                [-query_vectors / np.sqrt(sq_norms)[:, None], 0 * ones, ones]
            )
            magnitude = 2 * ones
        dtype = self._right.dtype if _is_float32_safe(sq_norms) else np.float64
        distances = left.astype(dtype) @ self._right.T
        if self.metric == "cosine":
            distances[:, self._squares == 0] = np.inf
        error = (left.shape[1] + 4) * float(np.finfo(self._right.dtype).eps) * magnitude
        return distances, (
            error if self.decimals is None else error + 10.0**-self.decimals
        )

    def settle(
        self, queries: pa.RecordBatch, pairs: Pairs, costs: np.ndarray
    ) -> np.ndarray:
        """Rescore ``pairs`` with their exact distances."""
        return self.measure(queries, pairs)

    def measure(self, queries: pa.RecordBatch, pairs: Pairs) -> np.ndarray:
        """Compute exact distances directly. If ``pairs`` outnumber rows, a run of equal vectors is computed once."""
        query_vectors, (query_idx, row_idx) = self._asked(queries), pairs
        is_run_start = mark_run_starts(
            query_idx,
            (
                self._copy_numbers[row_idx]
                if len(row_idx) > len(self.vectors)
                else row_idx
            ),
        )
        query_idx = query_idx[is_run_start]
        row_idx = row_idx[is_run_start]
        distances = np.empty(len(query_idx))
        for start in range(0, len(query_idx), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            distances[batch] = self._measure(
                query_vectors[query_idx[batch]],
                self.vectors[row_idx[batch]].astype(np.float64),
            )
        if self.decimals is not None:
            # Adding zero normalizes -0.0 to 0.0.
            distances = np.round(distances, self.decimals) + 0.0
        return np.repeat(
            distances, np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))
        )

    def _measure(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        def sum_in_order(terms: np.ndarray) -> np.ndarray:
            return np.cumsum(terms, axis=1)[:, -1]

        if self.metric == "l2":
            return sum_in_order(np.square(a - b))
        if self.metric == "dot":
            return 1 - sum_in_order(a * b)
        return 1 - sum_in_order(a * b) / (
            np.sqrt(sum_in_order(a * a)) * np.sqrt(sum_in_order(b * b))
        )

    def _asked(self, queries: pa.RecordBatch) -> np.ndarray:
        return as_matrix(queries[self.query_column], self.vectors.shape[1]).astype(
            np.float64
        )

    @cached_property
    def _squares(self) -> np.ndarray:
        return _squares(self.vectors)

    @cached_property
    def _right(self) -> np.ndarray:
        """The vectors augmented with their squared norm and a 1, so one matrix product yields the full distance."""
        num_rows, dimension = self.vectors.shape
        right = np.ones(
            (num_rows, dimension + 2),
            np.float32 if _is_float32_safe(self._squares) else np.float64,
        )
        right[:, :dimension], right[:, dimension] = self.vectors, self._squares
        if self.metric == "cosine":
            right[:, :dimension] /= np.sqrt(
                np.where(self._squares > 0, self._squares, 1)
            )[:, None]
        return right

    @cached_property
    def _copy_numbers(self) -> np.ndarray:
        return to_binary_array(self.vectors).dictionary_encode().indices.to_numpy()


@dataclass(frozen=True)
class HammingBlock:
    """A block of binary codes of ``width`` bytes, scored by Hamming distance to the query's code."""

    codes: pa.Array
    query_column: str
    width: int

    def estimate(self, queries: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return distances for all pairs, computed 64 bits at a time, and error bounds of zero."""
        distances = np.zeros((len(queries), len(self.codes)), np.float32)
        for query_words, row_words in zip(
            self._words(queries[self.query_column]), self._words(self.codes)
        ):
            distances += np.bitwise_count(query_words[:, None] ^ row_words)
        return distances, np.zeros(len(queries))

    def settle(
        self, queries: pa.RecordBatch, pairs: Pairs, costs: np.ndarray
    ) -> np.ndarray:
        """Return the estimates, which are already exact."""
        return costs.astype(np.float64)

    def measure(self, queries: pa.RecordBatch, pairs: Pairs) -> np.ndarray:
        """Compute distances for ``pairs`` only."""
        differing_bits = (
            self._words(queries[self.query_column])[:, pairs[0]]
            ^ self._words(self.codes)[:, pairs[1]]
        )
        return np.bitwise_count(differing_bits).sum(axis=0, dtype=np.float64)

    def _words(self, codes: pa.Array) -> np.ndarray:
        return (
            np.pad(to_byte_matrix(codes, self.width), ((0, 0), (0, -self.width % 8)))
            .view(np.uint64)
            .T.copy()
        )
