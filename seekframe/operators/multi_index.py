"""Exact Hamming search as equi-joins on substrings of the codes (multi-index hashing; Norouzi et al., 2012).

When split into m substrings, two codes that differ in fewer than m * (s + 1) bits have a substring that differs in at
most s bits. A query therefore probes its own substrings, then those with one bit flipped, then two, and stops once its
last result is closer than any unseen code can be. Queries that would match too many codes fall back to a full scan.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seekframe.columns import DISTANCE, RANK, ROW_ID, quoted
from seekframe.functions.filters import Compare, build_filter_condition
from seekframe.operators.knn import (
    NEAREST_FIRST,
    VectorSpace,
    get_distance_range,
    nearest_neighbours,
)
from seekframe.operators.lookup import Fetchable, with_columns
from seekframe.operators.queries import QueryBatch
from seekframe.operators.skew import salted_join
from seekframe.session import fits_broadcast, materialize

# Join key that packs a substring's position and value into one integer.
SUBSTRING = "substring"
MAX_SUBSTRING_BYTES = 4
# Per-query limits on bit flips: the number of lookups, and the fraction of uniformly distributed codes they would match.
MAX_LOOKUPS = 50_000
MAX_SHARE = 0.25


def default_substring_count(code_bytes: int) -> int:
    """Return the count for two-byte substrings (suitable up to a few hundred million codes), or one-byte if the size is odd."""
    return code_bytes if code_bytes % 2 else code_bytes // 2


@dataclass(frozen=True)
class MultiIndexHashing:
    """Indexes and searches the codes of a ``space`` by splitting them into ``count`` equal-length substrings."""

    space: VectorSpace
    count: int

    def __post_init__(self) -> None:
        size = self.space.dimension
        if not 0 < size <= self.count * MAX_SUBSTRING_BYTES or size % self.count:
            raise ValueError(
                f"{size} bytes do not make {self.count} substrings of 1 to {MAX_SUBSTRING_BYTES} bytes"
            )

    @property
    def bits(self) -> int:
        """The substring length in bits."""
        return 8 * self.space.dimension // self.count

    @property
    def max_flips(self) -> int:
        """The maximum number of bits a query flips before falling back to a full scan."""
        lookup_budget = min(MAX_LOOKUPS, MAX_SHARE * 2**self.bits)
        cumulative_lookups = accumulate(
            self.count * math.comb(self.bits, flips) for flips in range(self.bits + 1)
        )
        return max(0, sum(total <= lookup_budget for total in cumulative_lookups) - 1)

    def entries(self, rows: DataFrame) -> DataFrame:
        """Return one index entry per ``substring`` of each valid code, with its ``row_id`` and all its ``pieces``."""
        split_df = rows.where(self.space.usable()).selectExpr(
            ROW_ID, f"{self._cut(self.space.column)} AS pieces"
        )
        return self._each_substring(split_df, "pieces").select(
            SUBSTRING, ROW_ID, "pieces"
        )

    def search(
        self,
        entries: Callable[[DataFrame], DataFrame],
        queries: QueryBatch,
        rows: Fetchable,
        is_filtered: bool = False,
    ) -> DataFrame:
        """Return the same result as ``nearest_neighbours``, using the index.

        ``entries`` takes a column of substrings and must return at least their index entries. ``rows`` supplies the
        filter columns, and is scanned for queries whose neighbours lie beyond the probe radius. If ``is_filtered`` is
        set, entries that are not in ``rows`` are excluded.
        """
        keys = list(queries.keys)
        filters = self._comparisons(queries)
        pending_df = self._asked(queries, filters)
        results_df = None
        for flips in range(min(1, self.max_flips), self.max_flips + 1):
            pairs_df = self.pairs(
                entries,
                pending_df,
                range(0 if results_df is None else flips, flips + 1),
            )
            pairs_df = pairs_df.where(
                f"{DISTANCE} >= _query._low AND {DISTANCE} < _query._high"
            )
            if filters or is_filtered:
                enriched_df = with_columns(
                    pairs_df,
                    rows,
                    [name for name in queries.row_columns if name != ROW_ID],
                )
                pairs_df = enriched_df.withColumn("_row", F.struct("*")).where(
                    build_filter_condition(filters, "_row", "_query")
                )
            hits_df = pairs_df.select(
                *(f"_query.{key}" for key in keys), ROW_ID, DISTANCE
            )
            results_df = materialize(
                queries.best_of(
                    (
                        hits_df
                        if results_df is None
                        else hits_df.union(results_df.drop(RANK))
                    ),
                    NEAREST_FIRST,
                )
            )
            pending_df = materialize(
                self._unsettled(
                    pending_df, results_df, queries, self.count * (flips + 1)
                )
            )
            if pending_df.isEmpty():
                return results_df
        fallback_queries = replace(
            queries,
            frame=queries.frame.join(pending_df, keys, "left_semi"),
            large=False,
        )
        fallback_df = nearest_neighbours(
            rows if isinstance(rows, DataFrame) else rows(None),
            fallback_queries,
            self.space,
        )
        return results_df.join(pending_df, keys, "left_anti").unionByName(fallback_df)

    def pairs(
        self,
        entries: Callable[[DataFrame], DataFrame],
        queries: DataFrame,
        flips: range,
    ) -> DataFrame:
        """Return ``_query``, ``row_id`` and ``_distance`` for codes whose minimum substring distance is in ``flips``.

        Only the first of a code's closest substrings emits the pair, so no shuffle is needed to deduplicate.
        """
        probes_df = reduce(
            DataFrame.union,
            (self._probes(queries.select("_asked", "_query"), n) for n in flips),
        )
        entries_df = entries(probes_df.select(SUBSTRING))
        if fits_broadcast(probes_df):
            joined_df = entries_df.join(F.broadcast(probes_df), SUBSTRING)
        else:
            joined_df = salted_join(entries_df, probes_df, [SUBSTRING], [ROW_ID])
        distance_exprs = [
            f"bit_count(pieces[{i}] ^ _asked[{i}])" for i in range(self.count)
        ]
        distances_df = joined_df.selectExpr(
            "*", f"array({', '.join(distance_exprs)}) AS _apart"
        )
        deduplicated_df = distances_df.where(
            "array_position(_apart, array_min(_apart)) = _place + 1"
        )
        return deduplicated_df.selectExpr(
            "_query", ROW_ID, f"double({' + '.join(distance_exprs)}) AS {DISTANCE}"
        )

    def _comparisons(self, queries: QueryBatch) -> list[Compare]:
        """Return all query filters except the distance range."""
        distance_range = get_distance_range(queries)
        filters = [
            cond
            for cond in queries.conditions
            if cond is not distance_range
            or distance_range.space.column != self.space.column
        ]
        if not all(isinstance(cond, Compare) for cond in filters):
            raise ValueError(
                "the filters of a Hamming search must be comparisons, or a band of its own distances"
            )
        return filters + (
            [Compare(queries.within, "=", queries.within)] if queries.within else []
        )

    def _asked(self, queries: QueryBatch, filters: list[Compare]) -> DataFrame:
        """Select each valid query's keys, maximum ``rank``, substrings (``_asked``) and pass-through ``_query`` struct."""
        distance_range = get_distance_range(queries)
        valid_df = queries.frame.where(self.space.usable(queries.vector))
        low, high = (
            distance_range.bounds()
            if distance_range
            else (F.lit(-math.inf), F.lit(math.inf))
        )
        query_columns = dict.fromkeys(
            map(quoted, [*queries.keys, *(cond.query_column for cond in filters)])
        )
        return (
            valid_df.dropna(subset=quoted(queries.within))
            if queries.within
            else valid_df
        ).select(
            *queries.keys,
            queries.limits().alias(RANK),
            F.expr(self._cut(queries.vector)).alias("_asked"),
            F.struct(low.alias("_low"), high.alias("_high"), *query_columns).alias(
                "_query"
            ),
        )

    def _cut(self, column: str) -> str:
        width = self.bits // 8
        pieces = (
            f"substring({quoted(column)}, {i * width + 1}, {width})"
            for i in range(self.count)
        )
        return f"array({', '.join(f'bigint(conv(hex({piece}), 16, 10))' for piece in pieces)})"

    def _each_substring(self, codes: DataFrame, pieces: str) -> DataFrame:
        exploded_df = codes.selectExpr("*", f"posexplode({pieces}) AS (_place, _piece)")
        return exploded_df.selectExpr(
            "* EXCEPT (_piece)",
            f"shiftleft(bigint(_place), {self.bits}) + _piece AS {SUBSTRING}",
        )

    def _probes(self, queries: DataFrame, flips: int) -> DataFrame:
        """Expand each query to one row per ``substring`` that differs from one of its own in exactly ``flips`` bits."""
        probes_df = self._each_substring(queries, "_asked").withColumn(
            "_bit", F.lit(-1)
        )
        for remaining in range(flips, 0, -1):
            probes_df = probes_df.withColumn(
                "_bit", F.expr(f"explode(sequence(_bit + 1, {self.bits - remaining}))")
            )
            probes_df = probes_df.withColumn(
                SUBSTRING, F.expr(f"{quoted(SUBSTRING)} ^ shiftleft(1L, _bit)")
            )
        return probes_df.drop("_bit")

    @staticmethod
    def _unsettled(
        pending_df: DataFrame,
        results_df: DataFrame,
        queries: QueryBatch,
        min_unseen_distance: int,
    ) -> DataFrame:
        """Return the queries whose results could still be changed by a code at ``min_unseen_distance``."""
        pending_df = pending_df.where(f"_query._high > {min_unseen_distance}")
        if queries.limit is None:
            return pending_df
        return pending_df.join(
            results_df.where(f"{DISTANCE} < {min_unseen_distance}"),
            [*queries.keys, RANK],
            "left_anti",
        )
