"""Prune documents by score upper bounds before their postings are shuffled (MaxScore; Turtle and Flood, 1995).

Scores are additive over terms, so searching each term's top few postings gives a *threshold*: a lower bound on the
score of a query's last hit. With the query's terms sorted by maximum contribution, a document can reach the threshold
only if its highest-ranked term has a *minimum weight* (``_bar``), enough to cover what remains after all lower-ranked
terms contribute their maximum. Common terms contribute little and cannot reach their minimum weight, so their postings
are needed only to score other terms' *candidates*. Each block stores an upper bound on its weights, and blocks below
the minimum weight are not decoded during candidate generation.

With a selective filter, such as a small tenant, too few of the top postings match to establish a threshold. In that
case few rows match at all, so the rows of that filter *group* are used as the query's candidates instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seekframe.columns import ROW_ID, quoted
from seekframe.functions.filters import Compare
from seekframe.operators.postings import SCORE_UPPER_BOUND, WeightedPostings
from seekframe.operators.queries import QueryBatch
from seekframe.operators.ranking import top_k
from seekframe.operators.sieve import (
    MAX_KEYS,
    KeyPrefilter,
    are_hash_compatible,
    hash_sql,
)
from seekframe.session import can_broadcast, materialize, materialize_with_count

THRESHOLD = "_threshold"
# Candidate budget, applied separately to terms and to groups. Queries that need more run without pruning.
MAX_CONTENDERS = MAX_KEYS // 2

_TERM = ["field", "term"]


def champions(posting_lists: WeightedPostings, postings_per_term: int) -> DataFrame:
    """Return each term's champion list: the highest-weight postings from the blocks with the highest upper bounds.

    The set of terms must be small enough to broadcast.
    """
    top_blocks = top_k(
        posting_lists.bounded.select(*_TERM, SCORE_UPPER_BOUND),
        _TERM,
        [F.desc(SCORE_UPPER_BOUND)],
        postings_per_term,
    )
    min_weights = top_blocks.groupBy(*_TERM).agg(F.min(SCORE_UPPER_BOUND).alias("_bar"))
    return top_k(
        _prune_posting_blocks(posting_lists, min_weights),
        _TERM,
        [F.desc("weight"), ROW_ID],
        postings_per_term,
    ).select(*_TERM, ROW_ID, "weight")


def _prune_posting_blocks(
    posting_lists: WeightedPostings, min_weights: DataFrame
) -> DataFrame:
    """Return the postings of the blocks whose upper bound reaches their term's minimum weight (``_bar``)."""
    blocks = posting_lists.bounded.join(F.broadcast(min_weights), _TERM).where(
        f"{SCORE_UPPER_BOUND} >= _bar"
    )
    return replace(posting_lists, blocks=blocks).postings(keep=["_bar"])


@dataclass(frozen=True)
class Candidates:
    """Prefilters for the candidate ``row_ids`` of pruned queries and the ``open_terms`` of unpruned queries, if any."""

    row_ids: KeyPrefilter
    open_terms: KeyPrefilter | None

    def keep_postings(self, postings: DataFrame) -> DataFrame:
        """Drop postings that cannot affect any query's top results, before they are shuffled."""
        if self.open_terms is None:
            return self.keep_rows(postings)
        flagged = self.open_terms.mark(
            self.row_ids.mark(postings, "_contends"), "_is_open"
        )
        return flagged.where("_contends OR _is_open").drop("_contends", "_is_open")

    def keep_rows(self, rows: DataFrame) -> DataFrame:
        """Drop rows that cannot appear in any query's top results, before they are shuffled."""
        return self.row_ids.keep(rows) if self.open_terms is None else rows


def find_candidates(
    posting_lists: WeightedPostings,
    queries: QueryBatch,
    query_terms: DataFrame,
    thresholds: DataFrame,
    rows: DataFrame | None,
) -> Candidates:
    """Find the documents that can reach a query's ``_threshold``.

    For a query without a threshold, the candidates are all of its matches or all rows in its filter group.
    ``query_terms`` holds each query's keys with its ``WeightedPostings.terms`` and must be small enough to broadcast.
    ``rows`` provides the columns that the queries filter on.
    """
    keys, group_row_ids = list(queries.keys), None
    essential_terms = materialize(
        _with_min_weights(query_terms, thresholds, keys).where(
            f"_bar <= {SCORE_UPPER_BOUND}"
        )
    )
    if rows is not None and (
        group_scan := _plan_group_scan(queries, essential_terms, rows)
    ):
        essential_terms = essential_terms.join(group_scan.queries, keys, "left_anti")
        group_row_ids = group_scan.members
    min_weights = essential_terms.groupBy(*_TERM).agg(F.min("_bar").alias("_bar"))

    def get_candidate_postings(term_min_weights: DataFrame) -> DataFrame:
        return _prune_posting_blocks(posting_lists, term_min_weights).where(
            "weight >= _bar"
        )

    over_budget_terms = materialize(
        _find_keys_over_budget(
            get_candidate_postings(min_weights).groupBy(*_TERM).count(), _TERM
        )
    )
    row_ids = get_candidate_postings(
        min_weights.join(over_budget_terms, _TERM, "left_anti")
    ).select(ROW_ID)
    row_id_filter = _build_row_id_filter(
        row_ids if group_row_ids is None else row_ids.union(group_row_ids)
    )
    if over_budget_terms.isEmpty():
        return Candidates(row_id_filter, None)
    unpruned_queries = essential_terms.join(
        over_budget_terms, _TERM, "left_semi"
    ).select(*keys)
    unpruned_terms = materialize(
        query_terms.join(unpruned_queries, keys, "left_semi").select(*_TERM).distinct()
    )
    return Candidates(row_id_filter, KeyPrefilter.exact(unpruned_terms))


def _build_row_id_filter(row_ids: DataFrame) -> KeyPrefilter:
    """Build a row id prefilter that is exact if the ids can be broadcast, and approximate otherwise.

    A false positive keeps all of its postings, so it only adds scoring work.
    """
    distinct_ids, count = materialize_with_count(row_ids.distinct())
    return (
        KeyPrefilter.exact(distinct_ids)
        if can_broadcast(distinct_ids, count)
        else KeyPrefilter.of_bits(distinct_ids, count)
    )


def _find_keys_over_budget(counted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that exceed the candidate budget when it is allocated in ascending order of ``count``."""
    running_total = F.sum("count").over(Window.orderBy("count", *keys))
    return (
        counted.withColumn("_so_far", running_total)
        .where(f"_so_far > {MAX_CONTENDERS}")
        .select(*keys)
    )


def _with_min_weights(
    query_terms: DataFrame, thresholds: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``_bar``, the minimum weight a posting needs if its term is the document's highest-ranked query term."""
    max_contribution = F.col("idf") * F.col(SCORE_UPPER_BOUND)
    preceding_terms = (
        Window.partitionBy(*keys)
        .orderBy(max_contribution, *_TERM)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    required_score = F.coalesce(THRESHOLD, F.lit(0.0)) - F.coalesce(
        F.sum(max_contribution).over(preceding_terms), F.lit(0.0)
    )
    return query_terms.join(thresholds, list(keys), "left").withColumn(
        "_bar", required_score / F.col("idf")
    )


@dataclass(frozen=True)
class _GroupScan:
    """The keys of the ``queries`` that scan an entire filter group, and the row ids of those groups' ``members``."""

    queries: DataFrame
    members: DataFrame


def _plan_group_scan(
    queries: QueryBatch, essential_terms: DataFrame, rows: DataFrame
) -> _GroupScan | None:
    """Find the queries for which scanning a filter group is cheaper than reading postings.

    A query qualifies if its most selective equality filter matches fewer rows than the total posting count of its
    unprunable terms (those with no positive minimum weight).
    """
    keys = list(queries.keys)
    group_cols = _group_hashes(queries, rows)
    unprunable_terms = essential_terms.where("_bar <= 0")
    if group_cols is None or unprunable_terms.isEmpty():
        return None
    query_group_col, row_group_col = group_cols
    posting_counts = unprunable_terms.groupBy(*keys).agg(F.sum("df").alias("_postings"))
    query_groups = queries.frame.join(posting_counts, keys).select(
        *keys, "_postings", query_group_col
    )
    row_groups = rows.select(ROW_ID, row_group_col)

    def get_group_members(groups: DataFrame) -> DataFrame:
        return row_groups.join(
            F.broadcast(groups.select("_group").distinct()), "_group", "left_semi"
        )

    group_sizes = query_groups.join(
        get_group_members(query_groups).groupBy("_group").count(), "_group", "left"
    ).fillna(0, ["count"])
    smallest_groups = materialize(
        top_k(group_sizes.where("count < _postings"), keys, ["count", "_group"], 1)
    )
    over_budget_groups = _find_keys_over_budget(
        smallest_groups.select("_group", "count").distinct(), ["_group"]
    )
    selected_groups = smallest_groups.join(over_budget_groups, "_group", "left_anti")
    return _GroupScan(
        selected_groups.select(*keys), get_group_members(selected_groups).select(ROW_ID)
    )


def _group_hashes(queries: QueryBatch, rows: DataFrame) -> tuple[Column, Column] | None:
    """Return ``_group`` columns for queries and for rows, with one hash per active equality filter.

    Every hit of a query belongs to all of that query's groups.
    """
    equalities = [
        cond
        for cond in queries.conditions
        if isinstance(cond, Compare) and cond.comparison == "="
    ]
    filters = [
        (cond.row_column, cond.query_column, f"{quoted(cond.query_column)} IS NOT NULL")
        for cond in equalities
    ]
    if queries.within:
        filters.append((queries.within, queries.within, "true"))
    query_hashes, row_hashes = [], []
    for filter_idx, (row_col, query_col, is_active) in enumerate(filters):
        if are_hash_compatible(
            rows.schema[row_col].dataType, queries.frame.schema[query_col].dataType
        ):
            query_hashes.append(
                f"if({is_active}, {hash_sql(queries.frame, [query_col])} ^ {filter_idx}, NULL)"
            )
            row_hashes.append(
                f"nvl2({quoted(row_col)}, {hash_sql(rows, [row_col])} ^ {filter_idx}, NULL)"
            )

    def explode_hashes(hashes: list[str]) -> Column:
        return F.explode(F.array_compact(F.array(*map(F.expr, hashes)))).alias("_group")

    return (
        (explode_hashes(query_hashes), explode_hashes(row_hashes))
        if query_hashes
        else None
    )
