"""Quality filter that rejects short, repetitive or incompressible documents.

Prose has a fairly stable compression ratio (compressed size / original size), which decreases with text length. Text
far below the expected band is repetitive, and text above it is noise such as encoded binary data. Chunks are checked as
well as whole documents, because a mix of both defects can average out to a normal ratio.

The band depends on language and style, so it is fitted on the corpus, which is assumed to be mostly prose.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seekframe.llm.batches import Columns, text_bytes, with_computed_columns
from seekframe.llm.ragged import Ragged, factorize_keys, ranges
from seekframe.llm.words import Words, byte_class, in_byte_class, split_words

Bands = Sequence[tuple[float, float, float]]

# (length in bytes, min compression ratio, max compression ratio) for any kind of prose. Intermediate lengths are
# interpolated on a log scale. Bands fitted on a corpus stay within these bounds.
PROSE_BANDS = (
    (64, 0.30, 1.30),
    (256, 0.28, 1.05),
    (512, 0.24, 0.90),
    (1024, 0.20, 0.78),
    (2048, 0.19, 0.73),
    (4096, 0.18, 0.69),
    (16384, 0.16, 0.65),
    (65536, 0.14, 0.62),
    (1048576, 0.10, 0.60),
)
_WORD_CHARACTER_STARTS = byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]")
_SYMBOLS = byte_class(rb"[#*$%&|<>]")
_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    compression_ratio double, band int, n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long"""
_OBSERVATIONS_SCHEMA = (
    "n_words long, n_repeat_words long, bucket int, whole int, chunks array<int>"
)

# Ratios are histogrammed by length bucket, quantized relative to the midpoint of the prior band for their length.
_BUCKETS_PER_DOUBLING = 4
_RATIO_SCALE = 1000
# Histogram weight of one document. Its chunks split the same weight, so that long texts do not dominate.
_VOTE_SCALE = 1 << 20
# Converts a median absolute deviation (MAD) to the standard deviation of a normal distribution.
_MAD_TO_SPREAD = 1.4826
# Minimum spread as a fraction of the median, and the fraction added per doubling away from the observed lengths.
_MIN_SPREAD = 0.015
_SPREAD_PER_DOUBLING = 0.005


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. ``bands`` and ``chunk_bands`` apply to zstandard compression at ``level``.

    ``fit_bands`` moves the bands toward ``spreads_below`` and ``spreads_above`` robust standard deviations around the
    median ratio of at least ``min_documents`` documents of similar length. With n documents in total, the fitted limits
    get the weight ``n**2 / (n**2 + min_documents**2)``, so a small sample has little effect. The upper margin is wider
    because names, numbers and addresses raise the ratio of valid prose. Chunks use ``bands`` unless ``chunk_bands`` is
    set. Rules marked as ``fitted`` are applied without refitting.
    """

    min_words: int = 50
    repeat_window: int = 3
    max_repeat_percent: int = 50
    bands: Bands = PROSE_BANDS
    level: int = 3
    chunk_bytes: int = 2048
    max_bad_chunk_percent: int = 25
    chunk_bands: Bands | None = None
    spreads_below: float = 3.5
    spreads_above: float = 7.0
    min_documents: int = 30
    fitted: bool = False

    def base_faults(self) -> tuple[Column, Column]:
        """Return predicates on the metric columns for too few words and for too many repeated words."""
        n_words = F.col("n_words")
        return (
            n_words < self.min_words,
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words,
        )


def _band_limits(bands: Bands, lengths: np.ndarray) -> np.ndarray:
    """Interpolate the lower and upper band limits at the given lengths."""
    band_lengths, *limits = np.array(bands).T
    return np.array(
        [
            np.interp(np.log(np.maximum(lengths, 1)), np.log(band_lengths), limit)
            for limit in limits
        ]
    )


def _compare_to_band(
    bands: Bands, lengths: np.ndarray, ratios: np.ndarray
) -> np.ndarray:
    """Return -1 for ratios below the band, 1 above it, and 0 within it or if the text is too short to evaluate."""
    low, high = _band_limits(bands, lengths)
    return ((ratios > high).astype(np.int32) - (ratios < low)) * (
        lengths >= bands[0][0]
    )


def _count_duplicate_lines(texts: Ragged, words: Words) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    newlines = np.flatnonzero(texts.values == ord("\n"))
    segments = Ragged(
        texts.values, np.unique(np.concatenate([texts.offsets, newlines, newlines + 1]))
    )
    non_blank = np.flatnonzero(
        np.diff(np.searchsorted(words.positions, segments.offsets))
    )
    line_ids = (
        segments.to_binary().take(non_blank).dictionary_encode().indices.to_numpy()
    )
    text_indices = texts.owner_of(segments.starts[non_blank])
    _, first_indices = factorize_keys(text_indices * len(non_blank) + line_ids)
    return np.bincount(np.delete(text_indices, first_indices), minlength=len(texts))


def _count_repeated_words(words: Words, ngram_size: int) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring more than once in that text."""
    ids = words.ids
    starts = np.flatnonzero(ids.remaining() >= ngram_size)
    ngram_ids = ids.owners()[starts]
    for offset in range(ngram_size):
        ngram_ids, _ = factorize_keys(
            ngram_ids * len(words.vocabulary) + ids.values[starts + offset]
        )
    is_repeated = np.zeros(len(ids.values), bool)
    is_repeated[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1] + np.arange(ngram_size)[:, None]
    ] = True
    return ids.sums(is_repeated)


def _compression_ratios(
    rules: QualityRules, texts: Ragged
) -> tuple[np.ndarray, Ragged]:
    """Return compression ratios per text and per chunk. The last chunk overlaps the previous one to stay full size."""
    compress = zstandard.ZstdCompressor(level=rules.level).compress
    data = memoryview(texts.values)

    def compute_ratios(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        spans = zip(starts.tolist(), sizes.tolist(), strict=True)
        return np.array(
            [
                len(compress(data[start : start + size])) / size if size else 1.0
                for start, size in spans
            ]
        )

    doc_ratios = compute_ratios(texts.starts, texts.lengths)
    chunk_counts = -(-texts.lengths // rules.chunk_bytes)
    chunks = Ragged.of_lengths(
        ranges(np.zeros_like(chunk_counts), chunk_counts), chunk_counts
    )
    text_indices = chunks.owners()
    sizes = np.minimum(texts.lengths[text_indices], rules.chunk_bytes)
    starts = np.minimum(
        texts.starts[text_indices] + chunks.values * rules.chunk_bytes,
        texts.ends[text_indices] - sizes,
    )
    chunk_ratios = doc_ratios[text_indices]
    is_multi_chunk = chunk_counts[text_indices] > 1
    chunk_ratios[is_multi_chunk] = compute_ratios(
        starts[is_multi_chunk], sizes[is_multi_chunk]
    )
    return doc_ratios, Ragged.of_lengths(chunk_ratios, chunk_counts)


def _compute_compression_metrics(rules: QualityRules, texts: Ragged) -> Columns:
    doc_ratios, chunk_ratios = _compression_ratios(rules, texts)
    doc_flags = _compare_to_band(rules.bands, texts.lengths, doc_ratios)
    text_indices = chunk_ratios.owners()
    full_chunk_flags = _compare_to_band(
        rules.chunk_bands or rules.bands,
        np.array([rules.chunk_bytes]),
        chunk_ratios.values,
    )
    chunk_flags = np.where(
        chunk_ratios.lengths[text_indices] > 1,
        full_chunk_flags,
        doc_flags[text_indices],
    )
    return {
        "compression_ratio": doc_ratios,
        "band": doc_flags,
        "n_chunks": chunk_ratios.lengths,
        "n_repetitive_chunks": chunk_ratios.sums(chunk_flags < 0),
        "n_incompressible_chunks": chunk_ratios.sums(chunk_flags > 0),
    }


def _measure(rules: QualityRules, texts: Ragged) -> Columns:
    words = split_words(texts, lower=False)
    return {
        "n_words": words.ids.lengths,
        "word_chars": texts.sums(in_byte_class(texts.values, _WORD_CHARACTER_STARTS)),
        "n_symbols": texts.sums(in_byte_class(texts.values, _SYMBOLS)),
        "n_dup_lines": _count_duplicate_lines(texts, words),
        "n_repeat_words": _count_repeated_words(words, rules.repeat_window),
        **_compute_compression_metrics(rules, texts),
    }


def _compute_observations(rules: QualityRules, texts: Ragged) -> Columns:
    def quantize(lengths: np.ndarray, ratios: np.ndarray) -> np.ndarray:
        return np.rint(
            _RATIO_SCALE * ratios / _band_limits(rules.bands, lengths).mean(axis=0)
        ).astype(np.int32)

    words, (doc_ratios, chunk_ratios) = split_words(
        texts, lower=False
    ), _compression_ratios(rules, texts)
    return {
        "n_words": words.ids.lengths,
        "n_repeat_words": _count_repeated_words(words, rules.repeat_window),
        "bucket": _length_bucket(texts.lengths),
        "whole": quantize(texts.lengths, doc_ratios),
        "chunks": Ragged.of_lengths(
            quantize(np.array([rules.chunk_bytes]), chunk_ratios.values),
            chunk_ratios.lengths,
        ).to_lists(),
    }


def _length_bucket(lengths: np.ndarray | float) -> np.ndarray:
    return np.rint(_BUCKETS_PER_DOUBLING * np.log2(np.maximum(lengths, 1))).astype(
        np.int32
    )


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    return np.quantile(values, 0.5, weights=weights, method="inverted_cdf")


def _merge_sparse_buckets(
    buckets: np.ndarray, weights: np.ndarray, min_weight: int
) -> list[np.ndarray]:
    """Return masks that group adjacent buckets until they reach ``min_weight``. The last group includes any remainder."""
    masks, pending = [], np.zeros(len(buckets), bool)
    for bucket in np.unique(buckets):
        pending |= buckets == bucket
        if weights[pending].sum() >= min_weight:
            masks.append(pending)
            pending = np.zeros(len(buckets), bool)
    return [*masks[:-1], np.any([*masks[-1:], pending], axis=0)]


def _rolling_median(values: np.ndarray) -> np.ndarray:
    """Apply a five-point rolling median, which preserves trends but suppresses buckets dominated by duplicate texts."""
    return np.median(
        np.lib.stride_tricks.sliding_window_view(np.pad(values, 2, "edge"), 5), axis=1
    )


def _narrow_bands(
    rules: QualityRules,
    prior_bands: Bands,
    buckets: np.ndarray,
    bins: np.ndarray,
    weights: np.ndarray,
) -> Bands:
    """Narrow ``prior_bands`` toward the medians of a ratio histogram, more strongly as its total weight grows."""
    if not len(weights):
        return prior_bands
    group_stats = []
    for mask in _merge_sparse_buckets(
        buckets, weights, rules.min_documents * _VOTE_SCALE
    ):
        median = _weighted_median(bins[mask], weights[mask])
        spread = _MAD_TO_SPREAD * _weighted_median(
            abs(bins[mask] - median), weights[mask]
        )
        group_stats.append(
            (np.average(buckets[mask], weights=weights[mask]), median, spread)
        )
    centers, medians, spreads = np.array(group_stats).T
    max_bucket = max(buckets.max(), _length_bucket(prior_bands[-1][0]))
    lengths = prior_bands[0][0] * 2 ** (
        np.arange(max_bucket - _length_bucket(prior_bands[0][0]) + 1)
        / _BUCKETS_PER_DOUBLING
    )
    log_lengths = _BUCKETS_PER_DOUBLING * np.log2(lengths)
    median, spread = (
        np.interp(log_lengths, centers, _rolling_median(values))
        for values in (medians, spreads)
    )
    doublings = abs(log_lengths[:, None] - centers).min(axis=1) / _BUCKETS_PER_DOUBLING
    spread = (
        np.maximum(spread, _MIN_SPREAD * median)
        + _SPREAD_PER_DOUBLING * doublings * median
    )
    fitted_limits = np.array(
        [median - rules.spreads_below * spread, median + rules.spreads_above * spread]
    )
    # Outside the observed lengths the ratio may follow the prior band or plateau, so each limit uses the looser case.
    clipped_lengths = 2 ** (
        np.clip(log_lengths, centers[0], centers[-1]) / _BUCKETS_PER_DOUBLING
    )
    midpoints = np.sort(
        [_band_limits(rules.bands, x).mean(axis=0) for x in (lengths, clipped_lengths)],
        axis=0,
    )
    prior = _band_limits(prior_bands, lengths)
    fit_weight = 1 / (1 + (rules.min_documents * _VOTE_SCALE / weights.sum()) ** 2)
    low, high = prior + fit_weight * (
        np.clip(fitted_limits / _RATIO_SCALE * midpoints, *prior) - prior
    )
    return tuple(zip(lengths.tolist(), low.tolist(), high.tolist(), strict=True))


def fit_bands(docs: DataFrame, rules: QualityRules = QualityRules()) -> QualityRules:
    """Return ``rules`` with document and chunk bands fitted on the documents that pass the word count checks.

    Spark aggregates the ratios into a histogram by length, whose size is bounded regardless of the corpus size.
    """
    observations_df = with_computed_columns(
        docs.select("text"),
        text_bytes(),
        _OBSERVATIONS_SCHEMA,
        lambda: partial(_compute_observations, rules),
    )
    too_short, too_repetitive = rules.base_faults()
    n_chunks = F.size("chunks")
    is_chunk = F.col("place") > 0
    bins = F.when(n_chunks > 1, F.concat(F.array("whole"), "chunks")).otherwise(
        F.array("whole")
    )
    ratios_df = observations_df.where(~too_short & ~too_repetitive).select(
        "bucket", n_chunks.alias("n_chunks"), F.posexplode(bins).alias("place", "step")
    )
    bucket = F.when(is_chunk, int(_length_bucket(rules.chunk_bytes))).otherwise(
        F.col("bucket")
    )
    weight = F.when(is_chunk, F.ceil(_VOTE_SCALE / F.col("n_chunks"))).otherwise(
        _VOTE_SCALE
    )
    histogram = np.array(
        ratios_df.groupBy(is_chunk, bucket, "step").agg(F.sum(weight)).collect(),
        np.int64,
    ).reshape(-1, 4)
    doc_histogram, chunk_histogram = (
        histogram[histogram[:, 0] == chunk_flag, 1:].T for chunk_flag in (0, 1)
    )
    return replace(
        rules,
        bands=_narrow_bands(rules, rules.bands, *doc_histogram),
        chunk_bands=_narrow_bands(
            rules, rules.chunk_bands or rules.bands, *chunk_histogram
        ),
        fitted=True,
    )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics, a ``kept`` flag and the first failed rule (``rejected_for``) to each document.

    Words are split on ASCII whitespace and compared case-sensitively. The metrics are ``n_words``, ``word_chars``,
    ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines``, ``n_repeat_words``, ``compression_ratio`` (1 for an empty
    text), its ``band``, ``n_chunks``, ``n_repetitive_chunks`` and ``n_incompressible_chunks``.
    ``base_failed`` is true if the word count checks alone reject the document, as they do for empty or null text.

    Unless ``rules`` comes from ``fit_bands``, ``docs`` is scanned twice: eagerly to fit the bands, and again when the
    result is evaluated.
    """
    fitted_rules = rules if rules.fitted else fit_bands(docs, rules)
    metrics_df = with_computed_columns(
        docs, text_bytes(), _METRICS_SCHEMA, lambda: partial(_measure, fitted_rules)
    )
    too_short, too_repetitive = rules.base_faults()
    n_bad_chunks = F.col("n_repetitive_chunks") + F.col("n_incompressible_chunks")
    reason = (
        F.when(too_short, "too few words")
        .when(too_repetitive, "repeated words")
        .when(F.col("band") < 0, "repetitive")
        .when(F.col("band") > 0, "incompressible")
        .when(
            100 * n_bad_chunks > rules.max_bad_chunk_percent * F.col("n_chunks"),
            "bad chunks",
        )
    )
    result_columns = {
        "base_failed": too_short | too_repetitive,
        "rejected_for": reason,
        "kept": reason.isNull(),
    }
    return metrics_df.withColumns(result_columns)
