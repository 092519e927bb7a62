"""Exact substring deduplication across documents, using run-length BWT indexes.

An index of the whole corpus does not fit in one task, so the text is partitioned to co-locate identical substrings:

1. Each window of ``min_bytes`` gets an *anchor* (minimizer), the minimum hash of its shorter substrings. Identical
   windows have the same anchor. Adjacent windows usually share an anchor, and together form a *fragment*.
2. Anchors are counted across the corpus. Only fragments whose anchor occurs in multiple documents are shuffled, keyed
   by anchor. To limit skew, the windows of a hot anchor are shuffled individually, keyed by their own hashes.
3. Each shard builds run-length Burrows-Wheeler indexes of fragments from earlier documents, and queries them with
   fragments from later ones. A window is a duplicate if its matching statistic is at least ``min_bytes``.

Before both the shuffle and the matching, identical fragments are deduplicated to at most two representatives: one from
the first document that contains the fragment, and one from a later document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from seekframe.functions.arrays import mark_run_starts
from seekframe.llm.batches import Columns, store
from seekframe.llm.blocks import (
    Block,
    BlockStore,
    KeyCounts,
    BlockResponses,
    decode_totals,
)
from seekframe.llm.parcels import PARCELS, PacketFormat, Records
from seekframe.llm.ragged import (
    Ragged,
    merge_spans,
    factorize_keys,
    ranges,
    slice_bounds,
    stable_argsort,
)
from seekframe.llm.run_index import RunIndex
from seekframe.llm.words import mix_hashes

HOT_ANCHOR_DOCUMENTS = 16_384
FRAGMENTS_PER_SHARD = 200_000
FRAGMENTS_PER_INDEX = 8192
# Anchor bits in addition to the bit length of the corpus size. Hash collisions add work but do not affect the result.
SPARE_ANCHOR_BITS = 6
_HASHED_AT_ONCE = 1 << 15
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _take_rows(records: Records, rows: np.ndarray) -> dict[str, np.ndarray]:
    return {name: column[rows] for name, column in records.items()}


def _rolling_min_hashes(data: np.ndarray, kgram_bytes: int, choices: int) -> np.ndarray:
    """Hash every substring of ``kgram_bytes`` and return the rolling minimum over ``choices`` consecutive hashes."""
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    span = 8
    while span < kgram_bytes:
        step = min(span, kgram_bytes - span)
        mixed = hashes[:-step] * _ODD_MULTIPLIER
        mixed ^= mixed >> 29
        mixed += hashes[step:]
        hashes, span = mixed, span + step
    hashes *= _ODD_MULTIPLIER
    span = 1
    while span < choices:
        step = min(span, choices - span)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step
    return hashes


def _find_representatives(fragments: Records) -> np.ndarray:
    """Return the index of each fragment's representative, an identical fragment with the same match result.

    Copies in the first document share one representative. All later copies share one from the second document.
    """
    text = fragments["text"]
    doc_ids = fragments["doc_id"]
    binaries = pa.Array.from_buffers(
        pa.binary(text.shape[1]), len(text), [None, pa.py_buffer(text)]
    )
    content_ids = binaries.dictionary_encode().indices.to_numpy() + fragments[
        "windows"
    ].astype(np.int64) * len(text)
    doc_order = np.argsort(doc_ids, kind="stable")
    content_ids = content_ids[doc_order]
    doc_ids = doc_ids[doc_order]
    content_ids, first_rows = factorize_keys(content_ids)
    group_ids, first_rows = factorize_keys(
        2 * content_ids + (doc_ids > doc_ids[first_rows][content_ids])
    )
    representatives = np.empty(len(text), np.int64)
    representatives[doc_order] = doc_order[first_rows][group_ids]
    return representatives


@dataclass(frozen=True)
class _Fragmenter:
    """Splits blocks into fragments, each with a ``start`` offset, ``windows`` count, ``anchor`` and ``doc_id``."""

    min_bytes: int
    anchor_bits: int

    @property
    def most_windows(self) -> int:
        return self.min_bytes // 2 + 1

    @property
    def width(self) -> int:
        """The maximum fragment size in bytes, rounded up to whole 64-bit words."""
        return -(-(self.min_bytes + self.most_windows - 1) // 8) * 8

    def _anchor_runs(
        self, data: np.ndarray, is_boundary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and anchor of each run of windows sharing an anchor. Boundaries also start a new run."""
        starts = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.uint64)]
        prev_hash = None
        for offset in range(0, len(data) - self.min_bytes + 1, _HASHED_AT_ONCE):
            chunk = data[offset : offset + _HASHED_AT_ONCE + self.min_bytes - 1]
            min_hashes = _rolling_min_hashes(
                chunk, self.min_bytes - self.most_windows + 1, self.most_windows
            )
            is_run_start = mark_run_starts(min_hashes)
            is_run_start[0], prev_hash = min_hashes[0] != prev_hash, min_hashes[-1]
            run_starts = np.flatnonzero(
                is_run_start | is_boundary[offset : offset + len(min_hashes)]
            )
            starts.append(offset + run_starts)
            anchors.append(
                mix_hashes(min_hashes[run_starts]) >> (64 - self.anchor_bits)
            )
        return np.concatenate(starts), np.concatenate(anchors)

    def _fragments(self, block: Block) -> Records:
        """Return all fragments of a block, sorted by anchor and then by position."""
        texts = block.texts
        doc_ids = block.rows["doc_id"].cast(pa.int64())
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        is_boundary[texts.starts] = True
        starts, anchors = self._anchor_runs(texts.values, is_boundary)
        text_idx = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, texts.offsets))
        )
        window_ends = np.where(
            doc_ids.is_valid().to_numpy(), texts.ends - self.min_bytes + 1, 0
        )
        ends = np.minimum(
            np.append(starts, len(texts.values))[1:], window_ends[text_idx]
        )

        # Periodic text can keep one anchor indefinitely, so a run may need several fragments. Empty runs produce none.
        counts = np.maximum(-(-(ends - starts) // self.most_windows), 0)
        run_idx = np.repeat(np.arange(len(starts)), counts)
        starts = (
            starts[run_idx] + ranges(np.zeros_like(counts), counts) * self.most_windows
        )
        fragments = {
            "start": starts,
            "windows": np.minimum(ends[run_idx] - starts, self.most_windows),
            "anchor": anchors[run_idx],
            "doc_id": doc_ids.fill_null(0).to_numpy()[text_idx[run_idx]],
        }
        return _take_rows(fragments, stable_argsort(fragments["anchor"]))

    def anchor_counts(self, block: Block) -> KeyCounts:
        """Return the block's distinct anchors and the document frequency of each within the block."""
        fragments = self._fragments(block)
        anchors = fragments["anchor"][
            mark_run_starts(fragments["anchor"], fragments["doc_id"])
        ]
        run_starts = np.flatnonzero(mark_run_starts(anchors))
        return anchors[run_starts] << (64 - self.anchor_bits), np.diff(
            run_starts, append=len(anchors)
        )

    def expected_fragments(
        self, is_widespread: np.ndarray, totals: np.ndarray
    ) -> dict[str, int]:
        """Estimate an upper bound on the number of fragments shuffled for anchors with these totals."""
        hot_total = totals[is_widespread | (totals > HOT_ANCHOR_DOCUMENTS)].sum()
        return {
            "fragments": totals[totals > 1].sum() + hot_total * self.most_windows // 2
        }

    def shared_fragments(
        self, block: Block, anchor_totals: Records
    ) -> Iterator[Records]:
        """Yield batches of fragments whose anchor occurs in multiple documents, with zero-padded ``text``."""
        fragments = self._fragments(block)
        doc_freq = decode_totals(anchor_totals)[
            np.cumsum(mark_run_starts(fragments["anchor"])) - 1
        ]
        fragments = _take_rows(
            {**fragments, "hot": doc_freq > HOT_ANCHOR_DOCUMENTS},
            np.flatnonzero(doc_freq > 1),
        )
        counts = np.where(fragments["hot"], fragments["windows"], 1)
        padded = sliding_window_view(
            np.pad(block.texts.values, (0, self.width)), self.width
        )
        for low, high in slice_bounds(counts, FRAGMENTS_PER_SHARD):
            batch = _take_rows(
                fragments, np.repeat(np.arange(low, high), counts[low:high])
            )
            is_hot = batch["hot"]
            starts = ranges(fragments["start"][low:high], counts[low:high])
            batch["windows"][is_hot] = 1
            text = padded[starts] * self.filled(batch["windows"])
            words = (
                text[is_hot].view("<u8")
                + np.arange(self.width // 8, dtype=np.uint64) * _ODD_MULTIPLIER
            )
            batch["anchor"][is_hot] = mix_hashes(words).sum(axis=1) >> (
                64 - self.anchor_bits
            )
            yield {**batch, "start": starts, "text": text}

    def filled(self, windows: np.ndarray) -> np.ndarray:
        """Return a mask of the non-padding bytes of each fragment."""
        masks = (
            np.arange(self.width)
            < np.arange(self.most_windows + 1)[:, None] + self.min_bytes - 1
        )
        return masks[windows]


@dataclass(frozen=True)
class _RepeatMatcher:
    """Routes fragments to shards, finds duplicate windows in each shard, and removes them from the source blocks."""

    cutter: _Fragmenter
    sending: PacketFormat
    answering: PacketFormat
    whole_characters: bool

    def send(self, block: Block, anchor_totals: Records) -> Iterator[pa.RecordBatch]:
        for fragments in self.cutter.shared_fragments(block, anchor_totals):
            deduped = _take_rows(
                fragments,
                np.flatnonzero(
                    _find_representatives(fragments)
                    == np.arange(len(fragments["start"]))
                ),
            )
            shard_ids = deduped["anchor"] % np.uint64(self.sending.groups)
            yield self.sending.pack(
                {
                    **deduped,
                    "to": shard_ids,
                    "sender": np.broadcast_to(block.number, len(shard_ids)),
                }
            )

    def match(self, fragments: Records) -> pa.Table:
        """Return one shard's runs of windows that occur in an earlier document, addressed to their source blocks."""
        representatives = _find_representatives(fragments)
        unique_rows = np.flatnonzero(representatives == np.arange(len(representatives)))
        unique_rows = unique_rows[
            np.lexsort(
                [fragments["doc_id"][unique_rows], fragments["anchor"][unique_rows]]
            )
        ]
        is_duplicate = np.zeros(
            (len(representatives), self.cutter.most_windows + 1), bool
        )
        is_duplicate[unique_rows, :-1] = self._repeated_windows(
            _take_rows(fragments, unique_rows)
        )
        starts, ends = (
            np.flatnonzero(
                np.diff(is_duplicate[representatives].ravel(), prepend=False)
            )
            .reshape(-1, 2)
            .T
        )
        rows, offsets = np.divmod(starts, is_duplicate.shape[1])
        matches = {
            "start": fragments["start"][rows] + offsets,
            "windows": ends - starts,
        }
        return pa.table(
            self.answering.pack({"to": fragments["sender"][rows], **matches})
        )

    def _repeated_windows(self, fragments: Records) -> np.ndarray:
        """Return a mask of duplicate windows. ``fragments`` must be sorted by anchor and then by document.

        Each anchor's documents are paired bottom-up, as in a merge sort. At each level the earlier half of every pair
        is indexed and queried with the later half, so each document is compared with every earlier one exactly once.
        """
        doc_numbers = np.cumsum(
            mark_run_starts(fragments["anchor"], fragments["doc_id"])
        )
        rank = doc_numbers - np.maximum.accumulate(
            doc_numbers * mark_run_starts(fragments["anchor"])
        )
        is_duplicate = np.zeros((len(rank), self.cutter.most_windows), bool)
        active = np.arange(len(rank))
        while rank[active].any():
            pair_starts = np.flatnonzero(
                mark_run_starts(fragments["anchor"][active], rank[active] >> 1)
            )
            is_later = rank % 2 == 1
            pairs = Ragged(active, np.append(pair_starts, len(active)))
            full_pairs = pairs.take(
                np.flatnonzero(
                    ~is_later[active[pairs.starts]] & is_later[active[pairs.ends - 1]]
                )
            )
            for batch in full_pairs.slices(FRAGMENTS_PER_INDEX):
                earlier = batch.where(~is_later[batch.values])
                later = batch.where(is_later[batch.values])
                index = RunIndex(self._symbols(fragments, earlier))
                patterns = self._symbols(fragments, later)
                match_lengths = index.matching_statistics(
                    patterns, at_least=self.cutter.min_bytes
                )
                is_match = self.cutter.filled(fragments["windows"][later.values])
                is_match[is_match.copy()] = match_lengths >= self.cutter.min_bytes
                is_duplicate[later.values] |= is_match[:, : self.cutter.most_windows]
            # Drop fully duplicated fragments: their result is final, and earlier fragments cover all their windows.
            active = active[
                np.count_nonzero(is_duplicate[active], axis=1)
                < fragments["windows"][active]
            ]
            rank >>= 1
        return is_duplicate

    def _symbols(self, fragments: Records, pair_halves: Ragged) -> Ragged:
        """Map each pair's fragment bytes to a disjoint symbol range, so that many pairs can share one index."""
        windows = fragments["windows"][pair_halves.values]
        lengths = windows + self.cutter.min_bytes - 1
        data = fragments["text"][pair_halves.values][self.cutter.filled(windows)]
        return Ragged.of_lengths(
            np.repeat(256 * pair_halves.owners().astype(np.int32) + 1, lengths) + data,
            lengths,
        )

    def apply(self, block: Block, anchor_totals: Records, matches: Records) -> Columns:
        """Remove the duplicate windows from a block's texts."""
        texts = block.texts
        is_duplicate = np.zeros(len(texts.values) + 1, bool)
        is_duplicate[ranges(matches["start"], matches["windows"])] = True
        for fragments in self.cutter.shared_fragments(block, anchor_totals):
            starts = fragments["start"]
            windows = fragments["windows"]
            is_duplicate[ranges(starts, windows)] = is_duplicate[
                ranges(starts[_find_representatives(fragments)], windows)
            ]
        starts, ends = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        return _remove_spans(
            texts, starts, ends + self.cutter.min_bytes - 1, self.whole_characters
        )


def _remove_spans(
    texts: Ragged, starts: np.ndarray, ends: np.ndarray, whole_characters: bool
) -> Columns:
    """Remove byte spans from the texts. Spans may overlap but must not cross text boundaries."""
    text_idx = texts.owner_of(starts)
    for _ in range(3 * whole_characters):
        starts = starts - (
            (texts.values[starts] >> 6 == 2) & (starts > texts.starts[text_idx])
        )
        ends = ends + (
            (texts.values.take(ends, mode="clip") >> 6 == 2)
            & (ends < texts.ends[text_idx])
        )
    # Leave a one-byte gap after each text so that spans from different texts are never merged.
    padded = Ragged.of_lengths(texts.values, texts.lengths + 1)
    starts, ends = merge_spans(starts + text_idx, ends + text_idx)
    text_idx = padded.owner_of(starts)
    text_starts = padded.starts[text_idx]
    relative_spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    spans = Ragged(relative_spans, np.searchsorted(starts, padded.offsets))
    run_lengths = np.diff(
        np.column_stack([starts - text_idx, ends - text_idx]).ravel(),
        prepend=0,
        append=len(texts.values),
    )
    n_removed = spans.sums(ends - starts)
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    deduped = Ragged.of_lengths(texts.values[keep_mask], texts.lengths - n_removed)
    return {
        "n_bytes": texts.lengths,
        "n_removed": n_removed,
        "removed": spans.to_lists(),
        "kept_bytes": deduped.to_binary(),
    }


def remove_repeats(
    docs: DataFrame, min_bytes: int = 50, whole_characters: bool = False
) -> DataFrame:
    """Remove every substring of ``min_bytes`` that also occurs in a document with a smaller integer ``doc_id``.

    Substrings are matched against the original input and never cross documents. Adds ``n_bytes``, ``n_removed``, the
    ``removed`` spans (start and end as UTF-8 byte offsets) and the remaining ``kept_bytes``. With ``whole_characters``,
    spans are extended to character boundaries so that the remaining text is valid UTF-8. Rows with the same id are not
    deduplicated against each other. Rows with a null id keep all their text and cause no removals from other rows.
    """
    if min_bytes < 16:
        raise ValueError("min_bytes must be at least 16")
    blocks = BlockStore(docs)
    fragmenter = _Fragmenter(
        min_bytes, min(63, blocks.text_bytes.bit_length() + SPARE_ANCHOR_BITS)
    )
    anchor_totals, estimates = blocks.count_keys(
        fragmenter.anchor_counts, fragmenter.expected_fragments
    )

    span_fields = [("start", "i4"), ("windows", "i4")]
    content_fields = [
        ("anchor", "u8"),
        ("doc_id", "i8"),
        ("text", "u1", fragmenter.width),
    ]
    fragment_fields = [("to", "i4"), ("sender", "i8"), *span_fields, *content_fields]
    request_format = PacketFormat(
        fragment_fields,
        ["to", "sender", "anchor"],
        estimates["fragments"] // FRAGMENTS_PER_SHARD + 1,
    )
    response_format = PacketFormat([("to", "i8"), *span_fields], [], blocks.count)
    matcher = _RepeatMatcher(
        fragmenter, request_format, response_format, whole_characters
    )

    matches = store(
        request_format.per_group(
            blocks.map(matcher.send, PARCELS, anchor_totals), matcher.match, PARCELS
        )
    )
    schema = "n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept_bytes binary"
    return blocks.with_columns(
        matcher.apply,
        schema,
        anchor_totals,
        BlockResponses(response_format.routed(matches), response_format),
    )
