"""Detect benchmark contamination in training documents so that it can be removed.

Each task splits its documents into shards and builds a word-level suffix array for one shard at a time. Every suffix
of every benchmark item is then looked up by binary search. To avoid shuffling the corpus, the benchmark is sent to the
tasks in blocks of bounded size, with one corpus scan per block. Blocks after the first store only their matches.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Positions are 0-based word
offsets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seekframe.functions.arrays import mark_run_starts
from seekframe.llm.batches import (
    Columns,
    store,
    text_bytes,
    temp_column_name,
    with_computed_columns,
)
from seekframe.llm.ragged import Ragged, merge_spans, factorize_keys, slice_bounds
from seekframe.llm.suffix_array import SuffixArray
from seekframe.llm.words import ALPHANUMERIC, split_words
from seekframe.operators.skew import salted_join
from seekframe.session import fits_broadcast, materialize

SHARD_BYTES = 2 << 20
BENCHMARK_BLOCK_BYTES = 8 << 20
# Number of window occurrences to materialize per batch before merging them into passages.
OCCURRENCES_AT_ONCE = 1 << 20
# Number of (document, matched item) pairs to materialize per batch before returning them to Spark.
ITEMS_AT_ONCE = 1 << 18

_QUOTES = ("passages", "item_ids")


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of benchmark items, with words encoded as 1-based indices into ``vocabulary``."""

    ids: pa.Array
    words: Ragged
    vocabulary: pa.Array
    text_bytes: int

    @property
    def shard_bytes(self) -> int:
        """Target shard size. It is at least the block size, so searching a shard costs little more than sorting it."""
        return max(SHARD_BYTES, self.text_bytes)


def _iter_benchmark_blocks(benchmark: DataFrame) -> Iterator[_BenchmarkBlock]:
    """Deduplicate the items and hash-partition them into one or more blocks, depending on their total size."""
    items = benchmark.select(
        F.col("item_id").cast("string"), text_bytes().alias("text")
    )
    total_bytes = items.agg(
        F.sum(F.octet_length("text") + F.octet_length(text_bytes("item_id")) + 16)
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / BENCHMARK_BLOCK_BYTES)
    for block_id in range(num_blocks):
        block = (
            items.where(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
            )
            .distinct()
            .toArrow()
        )
        words = split_words(Ragged.of_bytes(block["text"]), ALPHANUMERIC)
        word_ids = words.ids.with_values(words.ids.values.astype(np.int32) + 1)
        yield _BenchmarkBlock(
            block["item_id"].combine_chunks(),
            word_ids,
            words.vocabulary,
            block["text"].nbytes,
        )


class _PhraseMatches(NamedTuple):
    """Suffix array ranges of matched phrases: the ``first`` row, occurrence count and length in words of each."""

    first: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray


class _SuffixArrayShard:
    """Suffix array over a shard of documents. Word ID 0 marks both document ends and out-of-vocabulary words."""

    def __init__(self, texts: Ragged, items: _BenchmarkBlock):
        words = split_words(texts, ALPHANUMERIC)
        vocab_ids = (
            pc.index_in(words.vocabulary, items.vocabulary).fill_null(-1).to_numpy() + 1
        )
        symbols = np.insert(vocab_ids[words.ids.values], words.ids.ends, 0)
        self.documents = Ragged.of_lengths(symbols, words.ids.lengths + 1)
        self._items = items.words
        self._index = SuffixArray(
            self.documents.values, depth=self._longest_known_run()
        )

    def _longest_known_run(self) -> int:
        return int(
            np.diff(np.flatnonzero(self.documents.values == 0), prepend=-1).max(
                initial=1
            )
        )

    def longest_matches(self) -> np.ndarray:
        """Return the length in words of the longest prefix of each item suffix that occurs in the shard."""
        words = self._items
        return self._index.longest_matches(
            words.values, np.arange(len(words.values)), words.remaining()
        )

    def find(
        self, suffixes: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, _PhraseMatches]:
        """Look up the first ``lengths`` words of each item suffix, which must occur in the shard.

        Returns a phrase ID for each suffix, and the matches of the distinct phrases.
        """
        first, counts = self._index.find(self._items.values, suffixes, lengths)
        phrase_ids, unique_idx = factorize_keys(
            first * len(self.documents.values) + lengths
        )
        return phrase_ids, _PhraseMatches(
            first[unique_idx], counts[unique_idx], lengths[unique_idx]
        )

    def locate(
        self, phrases: _PhraseMatches
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the phrase IDs and shard positions of all occurrences, in batches."""
        for low, high in slice_bounds(phrases.counts, OCCURRENCES_AT_ONCE):
            positions = self._index.positions(
                phrases.first[low:high], phrases.counts[low:high]
            )
            yield low + positions.owners(), positions.values


def _distinct_values_by_group(
    group_ids: np.ndarray, values: np.ndarray, count: int
) -> Ragged:
    """Return the distinct values of each of ``count`` groups, in ascending order."""
    _, unique_idx = factorize_keys(
        group_ids * (values.max(initial=0) + np.int64(1)) + values
    )
    return Ragged.of_lengths(
        values[unique_idx], np.bincount(group_ids[unique_idx], minlength=count)
    )


def _find_matching_passages(
    items: _BenchmarkBlock, window: int, texts: Ragged
) -> Iterator[Columns]:
    """Yield each text's maximal word spans covered by matching windows, and the items containing those windows.

    Each distinct window is located only once, however many items contain it. Windows that occur in the same items
    share one deduplicated item set.
    """
    shard = _SuffixArrayShard(texts, items)
    min_lengths = np.repeat(
        np.minimum(items.words.lengths, window), items.words.lengths
    )
    hits = np.flatnonzero(shard.longest_matches() >= min_lengths)
    window_ids, windows = shard.find(hits, min_lengths[hits])
    window_items = _distinct_values_by_group(
        window_ids, items.words.owner_of(hits).astype(np.int32), len(windows.first)
    )
    serialized_sets = Ragged(
        window_items.values.view(np.uint8), 4 * window_items.offsets
    ).to_binary()
    set_ids, unique_idx = factorize_keys(
        serialized_sets.dictionary_encode().indices.to_numpy()
    )

    starts = ends = np.empty(0, np.int64)
    item_sets = window_items.take(unique_idx)
    doc_sets = _distinct_values_by_group(starts, starts, len(texts))
    for phrase_ids, positions in shard.locate(windows):
        starts, ends = merge_spans(
            np.append(starts, positions),
            np.append(ends, positions + windows.lengths[phrase_ids]),
        )
        doc_idx = np.append(doc_sets.owners(), shard.documents.owner_of(positions))
        doc_sets = _distinct_values_by_group(
            doc_idx, np.append(doc_sets.values, set_ids[phrase_ids]), len(texts)
        )
    doc_starts = shard.documents.starts[shard.documents.owner_of(starts)]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    passages = Ragged(
        spans, np.searchsorted(starts, shard.documents.offsets)
    ).to_lists()

    for low, high in slice_bounds(
        doc_sets.sums(item_sets.lengths[doc_sets.values]), ITEMS_AT_ONCE
    ):
        batch = doc_sets.take(np.arange(low, high))
        members = item_sets.take(batch.values)
        doc_items = _distinct_values_by_group(
            np.repeat(batch.owners(), members.lengths), members.values, high - low
        )
        item_ids = doc_items.with_values(items.ids.take(doc_items.values)).to_lists()
        yield {
            "n_words": shard.documents.lengths[low:high] - 1,
            "passages": passages[low:high],
            "item_ids": item_ids,
        }


def _with_matches(docs: DataFrame, items: _BenchmarkBlock, window: int) -> DataFrame:
    schema = "n_words long, passages array<struct<start: long, end: long>>, item_ids array<string>"
    search = partial(_find_matching_passages, items, window)
    return with_computed_columns(
        docs, text_bytes(), schema, lambda: search, items.shard_bytes
    )


def _merge_stored_matches(df: DataFrame, stored_dfs: Sequence[DataFrame]) -> DataFrame:
    """Merge each row's passages and item IDs with those in ``stored_dfs``, joining on the text digest."""
    digest_col, extra_col, starts_col, ends_col = (temp_column_name() for _ in range(4))
    collected = F.struct(
        *(F.flatten(F.collect_list(name)).alias(name) for name in _QUOTES)
    )
    extra_df = store(
        reduce(DataFrame.union, stored_dfs)
        .groupBy(F.col("digest").alias(digest_col))
        .agg(collected.alias(extra_col))
    )
    df = df.withColumn(digest_col, F.sha2(text_bytes(), 256))
    if fits_broadcast(extra_df):
        df = df.join(F.broadcast(extra_df), digest_col, "left")
    else:
        df = salted_join(store(df), extra_df, [digest_col], ["doc_id"], "left")
    df = df.withColumns(
        {
            name: F.concat(name, F.coalesce(F.col(extra_col)[name], F.array()))
            for name in _QUOTES
        }
    )
    df = df.withColumns(
        {
            starts_col: F.sort_array("passages.start"),
            ends_col: F.sort_array("passages.end"),
        }
    )
    starts_sql = f"filter({starts_col}, (start, place) -> NOT (start <= get({ends_col}, place - 1)) <=> true)"
    ends_sql = f"filter({ends_col}, (stop, place) -> NOT (get({starts_col}, place + 1) <= stop) <=> true)"
    merged = F.expr(
        f"zip_with({starts_sql}, {ends_sql}, (start, stop) -> named_struct('start', start, 'end', stop))"
    )
    return df.withColumn("passages", merged).drop(
        digest_col, extra_col, starts_col, ends_col
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Flag document words that fall in a ``window``-word n-gram shared with a ``benchmark`` item (item_id, text).

    Items shorter than the window must match in full, and items with no words match nothing. Adds ``n_words``,
    ``passages`` (start and end of each span of flagged words, in order), ``n_hit`` (number of flagged words),
    ``item_ids`` (distinct, sorted as strings) and ``contaminated``. Duplicate items count once. An item with a null ID
    still flags words, but is not listed in ``item_ids``.
    """

    def store_block_matches(items: _BenchmarkBlock) -> DataFrame:
        hits_df = _with_matches(docs.select("text"), items, window).where(
            "size(passages) > 0"
        )
        return store(
            hits_df.select(
                F.sha2(text_bytes(), 256).alias("digest"), *_QUOTES
            ).dropDuplicates(["digest"])
        )

    blocks = _iter_benchmark_blocks(benchmark)
    matches_df = _with_matches(docs, next(blocks), window)
    if stored_dfs := list(map(store_block_matches, blocks)):
        matches_df = _merge_stored_matches(matches_df, stored_dfs)
    summary_cols = {
        "n_hit": F.expr(
            "aggregate(passages, 0L, (so_far, passage) -> so_far + passage.end - passage.start)"
        ),
        "item_ids": F.sort_array(F.array_distinct(F.array_compact("item_ids"))),
        "contaminated": F.size("passages") > 0,
    }
    return matches_df.withColumns(summary_cols)


def _longest_matches_per_shard(
    items: _BenchmarkBlock, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    item_idx = items.words.owners()
    for batch in batches:
        for low, high in slice_bounds(
            pc.binary_length(batch["text"]).to_numpy(), items.shard_bytes
        ):
            rows = batch[low:high].sort_by("doc_id", null_placement="at_start")
            shard = _SuffixArrayShard(Ragged.of_bytes(rows["text"]), items)
            match_lengths = shard.longest_matches()
            max_lengths = np.ones(len(items.ids), np.int64)
            np.maximum.at(max_lengths, item_idx, match_lengths)
            candidates = np.flatnonzero(match_lengths == max_lengths[item_idx])
            phrase_ids, phrases = shard.find(candidates, match_lengths[candidates])
            min_positions = np.full(len(phrases.first), len(shard.documents.values))
            for located_ids, positions in shard.locate(phrases):
                np.minimum.at(min_positions, located_ids, positions)
            order = np.lexsort([min_positions[phrase_ids], item_idx[candidates]])
            first_per_item = order[mark_run_starts(item_idx[candidates[order]])]
            suffixes = candidates[first_per_item]
            positions = min_positions[phrase_ids[first_per_item]]
            doc_idx = shard.documents.owner_of(positions)
            yield pa.record_batch(
                {
                    "item_id": items.ids.take(item_idx[suffixes]),
                    "n_words": match_lengths[suffixes],
                    "doc_id": rows["doc_id"].take(doc_idx),
                    "start": positions - shard.documents.starts[doc_idx],
                    "item_start": suffixes - items.words.starts[item_idx[suffixes]],
                }
            )


def find_longest_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find the longest exact match in the corpus for each item ID, as a measure of how much of the item has leaked.

    Returns ``item_id``, ``n_words``, ``doc_id``, and the match's offsets in the document (``start``) and in the item
    (``item_start``). Ties are broken by smallest ``doc_id`` (nulls first), then by earliest position. Items that share
    no words with the corpus are omitted.
    """
    texts_df = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    schema = "item_id string, n_words long, doc_id long, start long, item_start long"
    search_fns = (
        partial(_longest_matches_per_shard, items)
        for items in _iter_benchmark_blocks(benchmark)
    )
    match_dfs = [
        materialize(texts_df.mapInArrow(search_fn, schema)) for search_fn in search_fns
    ]
    best_match = F.min(
        F.struct((-F.col("n_words")).alias("negated"), "doc_id", "start", "item_start")
    )
    longest_df = (
        reduce(DataFrame.union, match_dfs)
        .groupBy("item_id")
        .agg(best_match.alias("best"))
    )
    return longest_df.select(
        "item_id", (-F.col("best.negated")).alias("n_words"), "best.*"
    ).drop("negated")
