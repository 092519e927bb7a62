"""Corpus-wide counts of n-grams and their distinct followers, in one request/response round between blocks and shards.

N-grams form a trie in which each n-gram's parent is its context. A whole subtree is sent to one shard, so that shard
sees all followers of the subtree's n-grams, and each record needs to carry only its last token. A *hot* n-gram would
make its subtree too large for one shard, so each of its children becomes the root of a separate subtree. The few hot
n-grams get partial counts on whichever shards receive them, and Spark sums those. Hot n-grams are detected from a
sample, which affects only the partitioning and never the counts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from seekframe.functions.arrays import mark_run_starts
from seekframe.llm.automaton import ROOT, NGrams
from seekframe.llm.batches import store
from seekframe.llm.blocks import Block, BlockStore, BlockResponses
from seekframe.llm.parcels import PARCELS, PacketFormat, Records
from seekframe.llm.ragged import factorize_hashes, ranges, stable_argsort
from seekframe.llm.words import mix_hashes

# Words are identified by 64-bit hashes, truncated to this many bits for the followers of one context within a shard.
# Fewer than one n-gram in ten million then shares its count with another because of a hash collision.
FOLLOWER_BITS = 36
# An n-gram is hot if its count exceeds the corpus bytes per shard divided by this value.
BYTES_PER_HOT_OCCURRENCE = 32
MAX_HOT_NGRAMS = 1 << 20
# Sample up to SAMPLE_STRETCHES byte ranges per block, or fewer if the sample would exceed SAMPLE_BYTES.
SAMPLE_STRETCHES = 32
STRETCH_BYTES = 256
SAMPLE_BYTES = 1 << 30

# ``depth`` is 0 for a hot n-gram, whose ``label`` is its hot index, and starts at 1 within a subtree. ``context`` is a
# hot index. Records at each depth are ordered by parent, and each parent stores its number of ``children``.
_REQUEST_FIELDS = [
    ("to", "i4"),
    ("sender", "i8"),
    ("depth", "u1"),
    ("context", "i4"),
    ("label", "u8"),
    ("children", "i4"),
]
_RESPONSE_FIELDS = [
    ("to", "i8"),
    ("shard", "i4"),
    ("elsewhere", "i8"),
    ("repeats", "i8"),
]
_HOT_COUNTS_SCHEMA = "hot long, context int, count long, followers long"


def _sample_counts(order: int, stretches: int, block: Block) -> list[pa.RecordBatch]:
    texts = block.texts
    sample_mask = (
        np.arange(max(len(texts.values) // stretches, STRETCH_BYTES)) < STRETCH_BYTES
    )
    ngrams = NGrams.of(
        texts.where(np.resize(sample_mask, len(texts.values))),
        np.ones(len(texts), bool),
        order,
    )
    hashes = np.zeros(len(ngrams.counts), np.uint64)
    for level in ngrams.levels:
        hashes[level] = ngrams.hashes(level, hashes[ngrams.context[level]])
    return [
        pa.record_batch(
            {"hash": hashes.view(np.int64), "count": ngrams.counts / sample_mask.mean()}
        )
    ]


def _find_hot_hashes(blocks: BlockStore, order: int) -> np.ndarray:
    """Return the sorted hashes of the hot n-grams. The first is that of the empty n-gram."""
    samples_per_block = int(
        np.clip(SAMPLE_BYTES // (STRETCH_BYTES * blocks.count + 1), 1, SAMPLE_STRETCHES)
    )
    sampled = blocks.map(
        partial(_sample_counts, order, samples_per_block), "hash long, count double"
    )
    estimated = sampled.groupBy("hash").agg(F.sum("count").alias("count"))
    hot = estimated.where(
        F.col("count") * blocks.count * BYTES_PER_HOT_OCCURRENCE > blocks.text_bytes
    )
    hashes = (
        hot.orderBy(F.desc("count"))
        .limit(MAX_HOT_NGRAMS)
        .toArrow()["hash"]
        .to_numpy()
        .view(np.uint64)
    )
    return np.union1d(hashes, np.zeros(1, np.uint64))


@dataclass(frozen=True)
class _ShardedNGrams:
    """A block's n-grams in request order: ``numbers`` holds their ids, ordered by ``depth`` and then ``shard``.

    Indexed by n-gram id, ``hot`` is the hot index or -1, and ``children`` is the child count within the same subtree.
    """

    numbers: np.ndarray
    shard: np.ndarray
    depth: np.ndarray
    hot: np.ndarray
    children: np.ndarray

    @classmethod
    def of(
        cls, ngrams: NGrams, hot_hashes: np.ndarray, num_shards: int, sender: int
    ) -> _ShardedNGrams:
        child_counts = np.bincount(
            ngrams.context[1:], minlength=len(ngrams.counts)
        ).astype(np.int32)
        first_child = np.cumsum(child_counts, dtype=np.int32) - child_counts + 1
        hot_index = np.full(len(child_counts), -1, np.int32)
        parents = np.array([ROOT])
        hashes = hot_hashes[:1]
        subtrees = []
        hot_index[ROOT] = 0
        while len(parents):
            child_ids = ranges(first_child[parents], child_counts[parents])
            hashes = ngrams.hashes(child_ids, np.repeat(hashes, child_counts[parents]))
            positions = (
                pc.index_in(hashes, pa.array(hot_hashes)).fill_null(-1).to_numpy()
            )
            is_hot, shard = positions > 0, (
                (hashes >> 32) * np.uint64(num_shards) >> 32
            ).astype(np.int32)
            subtrees.append((child_ids[~is_hot], shard[~is_hot]))
            parents = child_ids[is_hot]
            hashes = hashes[is_hot]
            hot_index[parents] = positions[is_hot]

        (roots, shard), hot_ids = map(
            np.concatenate, zip(*subtrees, strict=True)
        ), np.flatnonzero(hot_index > 0)
        child_counts[hot_ids] = 0
        order = stable_argsort(
            shard * np.int64(len(hot_hashes)) + hot_index[ngrams.context[roots]]
        )
        hot_shards = mix_hashes(np.full(len(hot_ids), sender, np.uint64)) % np.uint64(
            num_shards
        )
        levels = [(hot_ids, hot_shards.astype(np.int32)), (roots[order], shard[order])]
        for _ in ngrams.levels[1:]:
            parents, shard = levels[-1]
            levels.append(
                (
                    ranges(first_child[parents], child_counts[parents]),
                    np.repeat(shard, child_counts[parents]),
                )
            )
        depth = np.repeat(
            np.arange(len(levels), dtype=np.uint8), [len(shard) for _, shard in levels]
        )
        return cls(
            *map(np.concatenate, zip(*levels, strict=True)),
            depth,
            hot_index,
            child_counts,
        )


def _build_count_requests(
    asking: PacketFormat,
    grams_of: Callable[[Block], NGrams],
    hot_hashes: np.ndarray,
    block: Block,
) -> list[pa.RecordBatch]:
    ngrams = grams_of(block)
    sharded = _ShardedNGrams.of(ngrams, hot_hashes, asking.groups, block.number)
    labels = ngrams.token_hashes.take(ngrams.token)
    labels[ngrams.levels[0].stop :] &= np.uint64(2**FOLLOWER_BITS - 1)
    labels[sharded.hot > 0] = sharded.hot[sharded.hot > 0]
    records = {
        "to": sharded.shard,
        "sender": np.broadcast_to(block.number, len(sharded.numbers)),
        "depth": sharded.depth,
        "context": np.maximum(sharded.hot[ngrams.context], 0)[sharded.numbers],
        "label": labels[sharded.numbers],
        "children": sharded.children[sharded.numbers],
        "count": ngrams.counts[sharded.numbers],
    }
    return [asking.pack(records)]


def _aggregate_shard_counts(answering: PacketFormat, asked: Records) -> pa.Table:
    """Return one shard's response packets, followed by its partial counts for the hot n-grams."""
    depth = asked["depth"]
    context = asked["context"]
    count = asked["count"]
    keys = np.zeros(len(depth), np.uint64)
    parent_index = np.zeros(len(depth), np.int64)
    level = np.flatnonzero(depth == 1)
    keys[level] = mix_hashes(
        mix_hashes(context[level].astype(np.uint64)) + asked["label"][level]
    )
    for child_depth in range(2, int(depth.max()) + 1):
        parents = np.repeat(level, asked["children"][level])
        level = np.flatnonzero(depth == child_depth)
        keys[level], parent_index[level] = (
            mix_hashes(keys[parents] + asked["label"][level]),
            parents,
        )

    key_ids, first_indices = factorize_hashes(keys)
    totals = np.bincount(key_ids, count).astype(np.int64)[key_ids]
    is_representative = np.zeros(len(depth), bool)
    is_representative[first_indices] = True
    is_representative &= totals > 0
    followers = np.bincount(
        key_ids[parent_index[is_representative & (depth > 1)]],
        minlength=len(first_indices),
    )[key_ids]
    repeats = (totals - followers) * (asked["children"] > 0)
    responses = {
        "to": asked["sender"],
        "shard": asked["to"],
        "elsewhere": totals - count,
        "repeats": repeats,
    }

    is_hot, (hot_contexts, hot_followers) = depth == 0, np.unique(
        context[is_representative & (depth == 1)], return_counts=True
    )
    parts = [
        answering.pack(responses),
        {
            "hot": asked["label"][is_hot].astype(np.int64),
            "context": context[is_hot],
            "count": count[is_hot].astype(np.int64),
        },
        {"hot": [ROOT], "count": [int(count[(depth <= 1) & (context == ROOT)].sum())]},
        {"hot": hot_contexts.astype(np.int64), "followers": hot_followers},
    ]
    return pa.concat_tables(map(pa.table, parts), promote_options="default")


def _argsort_by_shard(shards: np.ndarray) -> np.ndarray:
    """Return the ``stable_argsort`` of shard ids that occur in long runs, sorting only the runs."""
    run_starts = np.flatnonzero(mark_run_starts(shards))
    order = stable_argsort(shards[run_starts])
    return ranges(run_starts[order], np.diff(run_starts, append=len(shards))[order])


@dataclass(frozen=True)
class CorpusCounts:
    """The ``totals`` and ``followers`` of the hot n-grams, used to decode a block's responses from all ``shards``."""

    shards: int
    hot_hashes: np.ndarray
    totals: np.ndarray
    followers: np.ndarray

    @property
    def tokens(self) -> int:
        """Total number of tokens counted."""
        return int(self.totals[ROOT])

    @property
    def types(self) -> int:
        """Number of distinct tokens counted."""
        return int(self.followers[ROOT])

    def of(
        self, ngrams: NGrams, block: Block, responses: Records
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return corpus counts for a block's n-grams, and distinct follower counts for those that are contexts in it."""
        sharded = _ShardedNGrams.of(ngrams, self.hot_hashes, self.shards, block.number)
        response_index = np.zeros(len(ngrams.counts), np.int64)
        response_index[sharded.numbers[_argsort_by_shard(sharded.shard)]] = (
            _argsort_by_shard(responses["shard"])
        )
        totals = ngrams.counts + responses["elsewhere"][response_index]
        followers = totals - responses["repeats"][response_index]
        is_hot = sharded.hot >= 0
        totals[is_hot], followers[is_hot] = (
            self.totals[sharded.hot[is_hot]],
            self.followers[sharded.hot[is_hot]],
        )
        return totals, followers


def count_ngrams(
    blocks: BlockStore, grams_of: Callable[[Block], NGrams], order: int
) -> tuple[CorpusCounts, BlockResponses]:
    """Count the n-grams up to ``order`` across all blocks. Each block can then look up its counts in its responses."""
    hot_hashes = _find_hot_hashes(blocks, order)
    request_format = PacketFormat(
        [*_REQUEST_FIELDS, ("count", "i4")], ["to", "sender", "context"], blocks.count
    )
    response_format = PacketFormat(_RESPONSE_FIELDS, ["to", "shard"], blocks.count)
    requests = blocks.map(
        partial(_build_count_requests, request_format, grams_of, hot_hashes), PARCELS
    )
    responses = store(
        request_format.per_group(
            requests,
            partial(_aggregate_shard_counts, response_format),
            f"{PARCELS}, {_HOT_COUNTS_SCHEMA}",
        )
    )

    hot_counts = (
        responses.where("hot IS NOT NULL")
        .groupBy("hot")
        .agg(F.max("context"), F.sum("count"), F.sum("followers"))
    )
    hot_index, *aggregates = (
        column.to_numpy() for column in hot_counts.fillna(0).toArrow().columns
    )
    context, totals, followers = hot_stats = np.zeros((3, len(hot_hashes)), np.int64)
    hot_stats[:, hot_index] = aggregates
    followers += np.bincount(context[1:][totals[1:] > 0], minlength=len(hot_hashes))
    packets = response_format.routed(
        responses.where("`to` IS NOT NULL").select("to", "parcel")
    )
    return CorpusCounts(blocks.count, hot_hashes, totals, followers), BlockResponses(
        packets, response_format
    )
