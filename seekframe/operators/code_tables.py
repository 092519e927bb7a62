"""Distance estimation for product-quantized index entries, using lookup tables instead of decoding.

An entry is reconstructed as its centroid plus one codeword per sub-vector. Its dot product with a query is therefore a
sum of terms that each depend on one code byte, and so is its squared norm. Every metric is derived from those two.

All pairs are first scored with lookup tables quantized to 16 bits, which moves a quarter of the bytes and has a known
error bound. Only the pairs that could be in a query's top k within that bound are rescored in double precision.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from seekframe.functions.arrays import to_byte_matrix, as_matrix
from seekframe.operators.block_search import Pairs
from seekframe.operators.knn import VectorScorer
from seekframe.operators.quantizer import CODES, PARTITION, Quantizer

# These batch sizes keep the lookup tables and running sums in the CPU cache.
_QUERY_BATCH_SIZE = 64
_SUMS_PER_BATCH = 1 << 16
_PAIR_BATCH_SIZE = 512
# A pair's quantized terms sum to at most this, plus half a unit of rounding per term, so they fit in 16 bits.
_MAX_SUM = 1 << 14
# Covers the rounding error of a few double-precision operations, relative to their largest operand.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class CodeScorer(VectorScorer):
    """Scores index entries by the distance from the query to their reconstructed vectors."""

    quantizer: Quantizer

    @property
    def row_columns(self) -> list[str]:
        """The partition and code columns of an index entry."""
        return [PARTITION, CODES]

    def prepare(self, rows: pa.RecordBatch) -> _QuantizedBlock:
        """Build a block from the entries and only the centroids they reference."""
        cell_ids, centroid_indices = np.unique(
            self.quantizer.cells_of(rows[PARTITION]), return_inverse=True
        )
        codes = to_byte_matrix(rows[CODES], self.quantizer.sub_vectors).T.astype(
            np.intp, order="C"
        )
        return _QuantizedBlock(
            self, self.quantizer.centroids[cell_ids], centroid_indices, codes
        )


@dataclass(frozen=True)
class _QuantizedBlock:
    """A block of index entries, stored as a centroid index per entry and a row of ``codes`` per sub-vector."""

    scorer: CodeScorer
    centroids: np.ndarray
    centroid_of: np.ndarray
    codes: np.ndarray

    def estimate(self, queries: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return approximate distances to the reconstructed vectors, and an error bound per query."""
        query_vectors = self._vectors_of(queries)
        distances = np.empty((len(query_vectors), len(self.centroid_of)))
        errors = np.empty(len(query_vectors))
        for start in range(0, len(query_vectors), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            (sums, scales), sq_norms = self._rounded_products(
                query_vectors[batch]
            ), np.square(query_vectors[batch]).sum(axis=1)
            self._to_distances(
                np.multiply(sums, scales[:, None], out=distances[batch]),
                self._squares,
                sq_norms[:, None],
            )
            errors[batch] = self._error(scales * (len(self.codes) + 2) / 2, sq_norms)
        return distances, errors

    def settle(
        self, queries: pa.RecordBatch, pairs: Pairs, costs: np.ndarray
    ) -> np.ndarray:
        """Rescore ``pairs`` in double precision. A pair's distance is bit-identical in any block."""
        query_vectors = self._vectors_of(queries)
        exact = np.empty(len(costs))
        decimals = self.scorer.space.decimals
        num_subspaces, num_codewords, sub_dimension = self._codewords.shape
        codewords = self._codewords.reshape(-1, sub_dimension)
        offsets = num_codewords * np.arange(num_subspaces)
        for start in range(0, len(exact), _PAIR_BATCH_SIZE):
            query_idx, row_idx = (
                indices[start : start + _PAIR_BATCH_SIZE] for indices in pairs
            )
            reconstructed = codewords.take(
                self.codes[:, row_idx].T + offsets, axis=0
            ).reshape(len(row_idx), -1)
            reconstructed += self.centroids[self.centroid_of[row_idx]]
            exact[start : start + _PAIR_BATCH_SIZE] = np.einsum(
                "pw,pw->p", reconstructed, query_vectors[query_idx]
            )
        self._to_distances(
            exact,
            self._squares[pairs[1]],
            np.square(query_vectors).sum(axis=1)[pairs[0]],
        )
        # Adding zero normalizes -0.0 to 0.0.
        return exact if decimals is None else np.round(exact, decimals) + 0.0

    def _vectors_of(self, queries: pa.RecordBatch) -> np.ndarray:
        return as_matrix(
            queries[self.scorer.query_column], self.scorer.space.dimension
        ).astype(np.float64)

    def _to_distances(
        self,
        products: np.ndarray,
        entry_sq_norms: np.ndarray,
        query_sq_norms: np.ndarray,
    ) -> None:
        """Convert the dot products of entries and queries to distances in place."""
        if self.scorer.space.metric == "l2":
            products *= -2
            products += entry_sq_norms
            products += query_sq_norms
            np.maximum(products, 0, out=products)
            return
        if self.scorer.space.metric == "cosine":
            norm_products = np.sqrt(entry_sq_norms) * np.sqrt(query_sq_norms)
            np.divide(products, norm_products, out=products, where=norm_products > 0)
            products[norm_products == 0] = -np.inf
        np.subtract(1, products, out=products)

    def _error(
        self, product_errors: np.ndarray, query_sq_norms: np.ndarray
    ) -> np.ndarray:
        """Bound the gap between estimated and rescored distances, given the error bounds of the dot products."""
        space = self.scorer.space
        tolerance = _ROUNDING_TOLERANCE + (
            0 if space.decimals is None else 10.0**-space.decimals
        )
        if space.metric == "l2":
            return (
                2 * product_errors
                + _ROUNDING_TOLERANCE * (self._squares.max() + query_sq_norms)
                + tolerance
            )
        if space.metric == "dot":
            return product_errors + tolerance
        min_norm = np.sqrt(self._squares.min(initial=np.inf, where=self._squares > 0))
        return product_errors / min_norm / np.sqrt(query_sq_norms) + tolerance

    def _rounded_products(
        self, query_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return quantized dot products (queries by entries) from the lookup tables, and a scale per query."""
        coarse = self.centroids @ query_vectors.T
        fine = self._codewords @ np.ascontiguousarray(query_vectors.T).reshape(
            len(self.codes), -1, len(query_vectors)
        )
        max_abs_sums = abs(coarse).max(axis=0) + abs(fine).max(axis=1).sum(axis=0)
        scales = np.maximum(max_abs_sums / _MAX_SUM, np.finfo(np.float64).tiny)
        coarse, fine = (
            np.rint(table * (1 / scales)).astype(np.int16) for table in (coarse, fine)
        )
        sums = coarse.take(self.centroid_of, axis=0)
        batch_size = _SUMS_PER_BATCH // len(query_vectors)
        for start in range(0, len(sums), batch_size):
            for table, codes in zip(fine, self.codes):
                sums[start : start + batch_size] += table.take(
                    codes[start : start + batch_size], axis=0
                )
        return np.ascontiguousarray(sums.T), scales

    @property
    def _codewords(self) -> np.ndarray:
        return self.scorer.quantizer.codebooks.centroids

    @cached_property
    def _squares(self) -> np.ndarray:
        """The squared norm of each entry's reconstructed vector."""
        sq_norms = np.square(self.centroids).sum(axis=1)[self.centroid_of]
        for codewords, sub_centroids, codes in zip(
            self._codewords, np.hsplit(self.centroids, len(self.codes)), self.codes
        ):
            # Unlike matrix multiplication, einsum gives a pair a bit-identical result in any block.
            table = 2 * np.einsum("iw,jw->ij", sub_centroids, codewords) + np.square(
                codewords
            ).sum(axis=1)
            sq_norms += table.take(self.centroid_of * len(codewords) + codes)
        return np.maximum(sq_norms, 0)
