"""BM25 ranking and phrase search for a table of text queries."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seekframe.columns import RANK, ROW_ID, SCORE, quoted
from seekframe.functions.arrays import position_in_run, mark_run_starts
from seekframe.functions.filters import Compare, build_filter_condition
from seekframe.functions.text import tokenize
from seekframe.operators.block_join import find_best_matches
from seekframe.operators.block_search import COST, LIMIT, Pairs
from seekframe.operators.max_score import THRESHOLD, champions, find_candidates
from seekframe.operators.postings import TextSource, WeightedPostings
from seekframe.operators.queries import QueryBatch
from seekframe.operators.ranking import top_k
from seekframe.operators.sieve import prefilter_by_keys
from seekframe.operators.skew import filter_by_keys, salted_join
from seekframe.session import (
    can_broadcast,
    broadcast_if_small,
    fits_broadcast,
    materialize,
    materialize_with_count,
)

# Scores are rounded to this precision before ranking, so that floating-point summation order cannot break a tie.
SCORE_DECIMALS = 6
# Scores that differ by this much cannot tie after rounding.
_SCORE_SLACK = 10.0 ** (1 - SCORE_DECIMALS)

# The same term in different fields is a different feature. Postings are shuffled with the feature's hash.
_FEATURE = "xxhash64(field, term)"
POSTINGS_AT_ONCE = 1 << 19
# With fewer documents than this, shuffling the postings is faster than pruning them.
PRUNE_ABOVE_DOCUMENTS = 50_000
# If the queries together request more hits per document than this, pruning eliminates almost no documents.
PRUNE_BELOW_HITS_PER_DOCUMENT = 0.5
# Number of top postings per term used to estimate a threshold when a filter may reject most of them.
CHAMPIONS_UNDER_FILTERS = 1000


def text_search(
    source: TextSource,
    queries: QueryBatch,
    rows: DataFrame | None = None,
    carry: Sequence[str] = (),
    prune: bool | None = None,
) -> DataFrame:
    """Rank the rows that share a token with each query, returning the query keys, ``row_id``, ``_score`` and ``rank``.

    Each field is scored with its own statistics, and the field scores are summed. If ``rows`` is given,
    hits are restricted to those rows, which also supply the ``carry`` columns and the columns that the
    queries filter on. Filters never change the statistics.

    ``prune`` uses score bounds to eliminate most documents before any shuffle, without changing the result; see
    ``seekframe.operators.max_score``. It is enabled by default unless the source is small, or there are so many
    queries that most documents are candidates for at least one of them.
    """
    query_terms = queries.frame.select(
        *queries.keys, _explode_distinct_terms(queries, source).alias("term")
    )
    posting_lists = WeightedPostings(*source.blocks_for(query_terms.select("term")))
    if prune is None:
        prune = _is_worth_pruning(max(posting_lists.totals.documents), queries)
    prune = prune and queries.limit is not None
    if prune:
        posting_lists = replace(
            posting_lists, blocks=source.for_many_passes(posting_lists.blocks)
        )
    query_terms = salted_join(
        query_terms, posting_lists.terms(), ["term"], queries.keys
    )
    postings = posting_lists.postings()
    if prune and fits_broadcast(query_terms := materialize(query_terms)):
        candidates = find_candidates(
            posting_lists,
            queries,
            query_terms,
            _estimate_score_thresholds(posting_lists, queries, query_terms, rows),
            rows,
        )
        postings = candidates.keep_postings(postings)
        rows = rows and candidates.keep_rows(rows)
    return _best_documents(postings, queries, query_terms, rows, carry)


def _is_worth_pruning(documents: int, queries: QueryBatch) -> bool:
    if documents <= PRUNE_ABOVE_DOCUMENTS or queries.large or queries.limit is None:
        return False
    requested_hits = (
        queries.frame.agg(F.sum(queries.limits().cast("double"))).first()[0] or 0
    )
    return requested_hits < PRUNE_BELOW_HITS_PER_DOCUMENT * documents


def _estimate_score_thresholds(
    posting_lists: WeightedPostings,
    queries: QueryBatch,
    asked: DataFrame,
    rows: DataFrame | None,
) -> DataFrame:
    """Return a strict lower bound on the k-th best score of each query whose terms' top postings yield k hits."""
    limit = queries.largest_limit()
    top_postings, count = materialize_with_count(
        champions(
            posting_lists,
            limit if rows is None else max(limit, CHAMPIONS_UNDER_FILTERS),
        )
    )
    rows = rows and filter_by_keys(
        rows, top_postings.select(ROW_ID), "left_semi", counted=count
    )
    query_limits = queries.frame.select(*queries.keys, queries.limits().alias(RANK))
    kth_hits = _best_documents(top_postings, queries, asked, rows).join(
        query_limits, [*queries.keys, RANK]
    )
    return kth_hits.select(
        *queries.keys, (F.col(SCORE) - 10.0**-SCORE_DECIMALS).alias(THRESHOLD)
    )


def _best_documents(
    postings: DataFrame,
    queries: QueryBatch,
    asked: DataFrame,
    rows: DataFrame | None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Group ``postings`` by document, and rank the documents against the query terms in ``asked``."""
    query_features = F.expr(
        f"sort_array(collect_list(struct({_FEATURE} AS name, idf AS weight))) AS _features"
    )
    weighted_queries = queries.frame.join(
        asked.groupBy(*queries.keys).agg(query_features), list(queries.keys)
    )
    documents = postings.selectExpr(
        ROW_ID, f"struct({_FEATURE} AS name, weight) AS feature"
    ).repartition(ROW_ID)
    documents = documents.groupBy(ROW_ID).agg(
        F.expr("collect_list(feature) AS _features")
    )
    if rows is not None:
        documents = documents.join(rows, ROW_ID)
    hits = find_best_matches(
        documents,
        replace(queries, frame=weighted_queries),
        _SparseDotProductScorer(),
        carry=carry,
        outline=rows,
    )
    return hits.withColumn(SCORE, F.expr(f"0 - {COST}")).drop(COST)


def phrase_search(
    source: TextSource, queries: QueryBatch, rows: DataFrame | None = None
) -> DataFrame:
    """Return the rows that contain each query's tokens consecutively and in order, ranked by BM25.

    The result has the columns of ``text_search`` plus ``occurrences``, the number of positions where the
    phrase starts. Each query is checked only against documents that contain its rarest term. If ``rows``
    is given, hits are restricted to those rows, which also supply the columns that the queries filter on.
    """
    filters = [
        *queries.conditions,
        *([Compare(queries.within, "=", queries.within)] if queries.within else []),
    ]
    if not all(isinstance(condition, Compare) for condition in filters):
        raise ValueError("the filters of a phrase search must be comparisons")
    phrases = queries.frame.where(
        f"{quoted(queries.within)} IS NOT NULL" if queries.within else "true"
    ).select(
        *queries.keys,
        queries.limits().alias(LIMIT),
        tokenize(queries.text, source.tokenizer).alias("_phrase"),
        F.struct(
            *dict.fromkeys(
                [
                    *queries.keys,
                    *(quoted(condition.query_column) for condition in filters),
                ]
            )
        ).alias("_query"),
    )
    query_terms = phrases.selectExpr("*", "explode(array_distinct(_phrase)) AS term")
    posting_lists = WeightedPostings(
        *source.blocks_for(query_terms.select("term"), with_positions=True)
    )
    postings = posting_lists.postings(with_positions=True)
    term_stats = posting_lists.terms()

    # Materialize the phrases so that Spark knows their size and can join a small set without another shuffle.
    anchored_phrases = materialize(
        _anchor_on_rarest_term(
            salted_join(query_terms, term_stats, ["term"], queries.keys), queries.keys
        )
    )
    anchor_terms = anchored_phrases.select("field", "term", "_holders").distinct()
    # Shuffle the positions of common terms only for documents that contain some phrase's rarest term.
    candidate_ids = postings.join(anchor_terms, ["field", "term"], "left_semi").select(
        ROW_ID
    )
    count = anchor_terms.selectExpr("coalesce(sum(_holders), 0)").first()[0]
    postings = (
        postings
        if can_broadcast(candidate_ids, count)
        else prefilter_by_keys(postings, candidate_ids)
    )
    candidate_ids = broadcast_if_small(candidate_ids, count)
    term_map = F.expr(
        "map_from_entries(collect_list(struct(term, struct(weight, positions)))) AS _held"
    )
    documents = (
        postings.join(candidate_ids, ROW_ID, "left_semi")
        .repartition(ROW_ID)
        .groupBy(ROW_ID, "field")
        .agg(term_map)
    )
    if rows is not None:
        filter_struct = F.struct(
            *map(quoted, dict.fromkeys([ROW_ID, *queries.row_columns]))
        )
        documents = documents.join(
            rows.select(ROW_ID, filter_struct.alias("_row")), ROW_ID
        )

    candidates = documents.selectExpr("*", "explode(map_keys(_held)) AS term").join(
        anchored_phrases, ["field", "term"]
    )
    candidates = candidates.where(build_filter_condition(filters, "_row", "_query"))
    matches = _score_phrase_matches(candidates, queries.keys)
    if queries.limit is None:
        return matches.drop(LIMIT)
    ranked = top_k(
        matches, queries.keys, [F.desc(SCORE), ROW_ID], queries.largest_limit()
    )
    return ranked.where(f"{RANK} <= {LIMIT}").drop(LIMIT)


def _anchor_on_rarest_term(terms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each phrase and field containing all its terms, return the ``_terms`` with their IDF and the rarest ``term``.

    ``_holders`` is the document frequency of the rarest term.
    """
    return (
        terms.groupBy(*keys, LIMIT, "_phrase", "_query", "field")
        .agg(
            F.expr("sort_array(collect_list(struct(idf, term)), false) AS _terms"),
            F.expr("min(df) AS _holders"),
        )
        .where("size(_terms) = size(array_distinct(_phrase))")
        .selectExpr("*", "_terms[0].term AS term")
    )


def _score_phrase_matches(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the score and occurrence count, summed over all fields, for each matching phrase-document pair."""
    # Fold over the phrase's tokens, tracking the positions at which the next token must appear.
    match_ends_sql = """aggregate(_phrase, _held[_phrase[0]].positions,
                        (due, token) -> transform(array_intersect(due, _held[token].positions), at -> at + 1))"""
    score_sql = "aggregate(_terms, 0D, (so_far, asked) -> so_far + asked.idf * _held[asked.term].weight)"
    return (
        candidates.selectExpr(
            *keys,
            LIMIT,
            ROW_ID,
            f"array_size({match_ends_sql}) AS occurrences",
            f"{score_sql} AS {SCORE}",
        )
        .where("occurrences > 0")
        .groupBy(*keys, LIMIT, ROW_ID)
        .agg(
            F.expr(f"round(sum({SCORE}), {SCORE_DECIMALS}) AS {SCORE}"),
            F.expr("CAST(sum(occurrences) AS INT) AS occurrences"),
        )
    )


def _explode_distinct_terms(queries: QueryBatch, source: TextSource) -> Column:
    return F.explode(F.array_distinct(tokenize(queries.text, source.tokenizer)))


class _SparseDotProductScorer:
    """Computes a pair's cost as the negated dot product of the query's and the row's sparse feature weights."""

    row_columns = query_columns = ("_features",)

    def prepare(self, rows: pa.RecordBatch) -> _InvertedIndexBlock:
        features = rows["_features"].flatten()
        encoded_names = features.field("name").dictionary_encode()
        by_feature = pc.sort_indices(encoded_names.indices).to_numpy()
        return _InvertedIndexBlock(
            names=encoded_names.dictionary,
            bounds=np.append(0, np.cumsum(np.bincount(encoded_names.indices))),
            holders=pc.list_parent_indices(rows["_features"]).to_numpy()[by_feature],
            weights=features.field("weight").to_numpy()[by_feature],
            rows=len(rows),
        )


class _QueryTerms(NamedTuple):
    """Query terms found in a block, sorted by ``query``, with their feature index (``number``) and weight."""

    query: np.ndarray
    number: np.ndarray
    weight: np.ndarray


@dataclass(frozen=True)
class _InvertedIndexBlock:
    """A block's inverted index. ``bounds`` has each feature's offsets into ``holders`` (row indices) and ``weights``."""

    names: pa.Array
    bounds: np.ndarray
    holders: np.ndarray
    weights: np.ndarray
    rows: int

    def matches(
        self,
        queries: pa.RecordBatch,
        cutoffs: np.ndarray | None = None,
        limits: np.ndarray | None = None,
    ) -> Iterator[tuple[Pairs, np.ndarray]]:
        """Sum the postings of each query's features by row, skipping non-matching pairs; see ``SparseBlock``.

        If score bounds leave a query with few candidates, only their postings are looked up, as in ``max_score``.
        """
        features = queries["_features"].flatten()
        parent_idx = pc.list_parent_indices(queries["_features"])
        feature_lookup = pc.index_in(features.field("name"), value_set=self.names)
        matched_terms = pa.record_batch(
            {
                "query": parent_idx,
                "number": feature_lookup,
                "weight": features.field("weight"),
            }
        ).drop_null()
        query, feature_idx, weight = query_terms = _QueryTerms(
            *(column.to_numpy() for column in matched_terms.columns)
        )
        min_scores = (
            np.zeros(len(queries)) if cutoffs is None else -cutoffs - _SCORE_SLACK
        )
        doc_freqs = essential_counts = (
            self.bounds[feature_idx + 1] - self.bounds[feature_idx]
        )
        # Sorting postings by weight only pays off if the queries would otherwise read more than the block contains.
        if doc_freqs.sum() > len(self.holders):
            if limits is not None:
                np.maximum.at(
                    min_scores,
                    query,
                    self._assured(query_terms, limits[query], doc_freqs) - _SCORE_SLACK,
                )
            essential_counts = self._leading(query_terms, min_scores)
        lookup_counts = essential_counts * np.bincount(query)[query]
        is_pruned = np.bincount(query, lookup_counts - doc_freqs)[query] < 0
        for mask, work, get_postings in (
            (~is_pruned, doc_freqs, self._all_of),
            (is_pruned, lookup_counts, self._contenders_of),
        ):
            for terms in _batch_terms_by_query(np.flatnonzero(mask), query, work):
                term_idx, posting_idx = get_postings(
                    query_terms,
                    terms,
                    np.where(
                        is_pruned[terms], essential_counts[terms], doc_freqs[terms]
                    ),
                )
                query_idx = query[term_idx]
                row_idx = self.holders[posting_idx]
                pair_starts = np.flatnonzero(mark_run_starts(query_idx, row_idx))
                scores = np.add.reduceat(
                    weight[term_idx] * self.weights[posting_idx], pair_starts
                )
                is_candidate = scores >= min_scores[query_idx[pair_starts]]
                yield (
                    query_idx[pair_starts[is_candidate]],
                    row_idx[pair_starts[is_candidate]],
                ), -np.round(scores[is_candidate], SCORE_DECIMALS)

    def _all_of(
        self, asked: _QueryTerms, terms: np.ndarray, doc_freqs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return term and posting indices for all postings of ``terms``, sorted by query, row and term."""
        term_idx = np.repeat(terms, doc_freqs)
        posting_idx = self.bounds[asked.number[term_idx]] + position_in_run(term_idx)
        order = np.argsort(
            asked.query[term_idx] * self.rows + self.holders[posting_idx], kind="stable"
        )
        return term_idx[order], posting_idx[order]

    def _contenders_of(
        self, asked: _QueryTerms, terms: np.ndarray, essential_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_all_of``, but only for rows in the top ``essential_counts`` postings, by weight, of a query term."""
        term_idx = np.repeat(terms, essential_counts)
        top_postings = self._heaviest_first[0][
            self.bounds[asked.number[term_idx]] + position_in_run(term_idx)
        ]
        pair_keys = np.sort(
            asked.query[term_idx] * self.rows + self.holders[top_postings]
        )
        query_idx, row_idx = np.divmod(pair_keys[mark_run_starts(pair_keys)], self.rows)
        start, end = np.searchsorted(asked.query, [query_idx, query_idx + 1])
        pair_idx = np.repeat(np.arange(len(query_idx)), end - start)
        term_idx = start[pair_idx] + position_in_run(pair_idx)
        lookup_keys = asked.number[term_idx] * np.int64(self.rows) + row_idx[pair_idx]
        posting_idx = np.searchsorted(self._addresses, lookup_keys, "right") - 1
        is_found = self._addresses[posting_idx] == lookup_keys
        return term_idx[is_found], posting_idx[is_found]

    def _assured(
        self, asked: _QueryTerms, limits: np.ndarray, doc_freqs: np.ndarray
    ) -> np.ndarray:
        """For each term, return a score that ``limits`` rows reach on that term alone, or 0 if fewer contain it."""
        kth_posting = self._heaviest_first[0][
            self.bounds[asked.number] + np.minimum(limits, doc_freqs) - 1
        ]
        return asked.weight * self.weights[kth_posting] * (doc_freqs >= limits)

    def _leading(self, asked: _QueryTerms, min_scores: np.ndarray) -> np.ndarray:
        """Count each term's essential postings: those that can reach ``min_scores`` when adding all weaker terms."""
        (sorted_postings, sort_keys), starts = (
            self._heaviest_first,
            self.bounds[asked.number],
        )
        max_scores = asked.weight * self.weights[sorted_postings[starts]]
        order = np.lexsort((max_scores, asked.query))
        weaker_terms_bound = np.empty(len(max_scores))
        prefix_sums = np.cumsum(max_scores[order]) - max_scores[order]
        weaker_terms_bound[order] = prefix_sums - np.maximum.accumulate(
            prefix_sums * mark_run_starts(asked.query)
        )
        min_weights = (min_scores[asked.query] - weaker_terms_bound) / asked.weight
        return (
            np.searchsorted(sort_keys, self._rank(asked.number, min_weights), "right")
            - starts
        )

    def _rank(self, feature_idx: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a single sort key that orders by feature and then by descending weight."""
        return 4.0 * feature_idx - np.clip(weights / self.weights.max(), 0, 2)

    @cached_property
    def _addresses(self) -> np.ndarray:
        """Each posting's feature and row index encoded as one integer key, in ascending order."""
        return (
            np.repeat(np.arange(len(self.names)) * self.rows, np.diff(self.bounds))
            + self.holders
        )

    @cached_property
    def _heaviest_first(self) -> tuple[np.ndarray, np.ndarray]:
        """Posting indices sorted by their ``_rank`` key, and the sorted keys."""
        sort_keys = self._rank(self._addresses // self.rows, self.weights)
        order = np.argsort(sort_keys)
        return order, sort_keys[order]


def _batch_terms_by_query(
    terms: np.ndarray, query: np.ndarray, work: np.ndarray
) -> list[np.ndarray]:
    """Split ``terms`` at query boundaries into batches whose total ``work`` is about ``POSTINGS_AT_ONCE``."""
    work_offsets = np.maximum.accumulate(
        (np.cumsum(work[terms]) - work[terms]) * mark_run_starts(query[terms])
    )
    return np.split(
        terms, np.flatnonzero(mark_run_starts(work_offsets // POSTINGS_AT_ONCE))
    )[1:]
