"""Surface-level text statistics that are independent of language and topic."""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc

from seekframe.llm.ragged import Ragged, factorize_keys
from seekframe.llm.words import Words, byte_class, in_byte_class, split_words

# Byte classes. The fraction of a text's bytes in each class is reported as ``<name>_share``.
_BYTE_KINDS = {
    "lower_case": byte_class(rb"[a-z]"),
    "upper_case": byte_class(rb"[A-Z]"),
    "digit": byte_class(rb"[0-9]"),
    "white_space": byte_class(rb"[\x20\x09-\x0D]"),
    "sentence_mark": byte_class(rb"[.!?]"),
    "clause_mark": byte_class(rb"[,;:]"),
    "symbol": byte_class(rb"[#$%&*+/<=>@\[\\\]^_`{|}~]"),
    "control": byte_class(rb"[\x00-\x08\x0E-\x1F\x7F]"),
    "non_ascii": byte_class(rb"[\x80-\xFF]"),
}
_LETTERS = byte_class(rb"[A-Za-z\x80-\xFF]")
_WITHIN_LINE = byte_class(rb"[^\n]")
_SHORT_WORD_BYTES = 3
_WINDOW_WIDTHS = (2, 3, 4)

Statistics = dict[str, np.ndarray]


def count_distinct_words(words: Words) -> np.ndarray:
    """Return the number of distinct words in each text."""
    text_idx = words.ids.owners()
    _, first_indices = factorize_keys(
        text_idx * len(words.vocabulary) + words.ids.values
    )
    return np.bincount(text_idx[first_indices], minlength=len(words.ids))


def _mean_per_sequence(sequences: Ragged, values: np.ndarray) -> np.ndarray:
    return sequences.sums(values) / np.maximum(sequences.lengths, 1)


def _greatest(sequences: Ragged, values: np.ndarray) -> np.ndarray:
    non_empty = sequences.lengths > 0
    max_values = np.zeros(len(sequences))
    max_values[non_empty] = np.maximum.reduceat(values, sequences.starts[non_empty])
    return max_values


def _sizes(words: Words) -> np.ndarray:
    return pc.binary_length(words.vocabulary).to_numpy()[words.ids.values]


def _byte_statistics(texts: Ragged) -> Statistics:
    counts = np.bincount(
        texts.owners() * 256 + texts.values, minlength=256 * len(texts)
    ).reshape(-1, 256)
    sizes = np.maximum(texts.lengths, 1)
    return {
        "bytes": texts.lengths,
        "byte_entropy": np.log2(sizes)
        - (counts * np.log2(np.maximum(counts, 1))).sum(axis=1) / sizes,
        **{
            f"{name}_share": counts @ np.frombuffer(mask, np.uint8) / sizes
            for name, mask in _BYTE_KINDS.items()
        },
    }


def _word_statistics(words: Words) -> Statistics:
    ids = words.ids
    sizes = _sizes(words)
    vocab_bytes = Ragged.of_bytes(words.vocabulary)
    has_no_letter = vocab_bytes.sums(in_byte_class(vocab_bytes.values, _LETTERS)) == 0
    return {
        "words": ids.lengths,
        "mean_word_bytes": _mean_per_sequence(ids, sizes),
        "longest_word_bytes": _greatest(ids, sizes),
        "short_word_share": _mean_per_sequence(ids, sizes <= _SHORT_WORD_BYTES),
        "letterless_word_share": _mean_per_sequence(ids, has_no_letter[ids.values]),
    }


def _repetition_statistics(words: Words) -> Statistics:
    """Compute word repetition ratios for each text, and the fraction of its words that start a repeated n-gram."""
    ids, remaining = words.ids, words.ids.remaining()
    ngram_ids, _ = factorize_keys(ids.owners() * len(words.vocabulary) + ids.values)
    occurrences = np.bincount(ngram_ids)[ngram_ids]
    starts = np.arange(len(ngram_ids))
    stats = {
        "distinct_word_share": _mean_per_sequence(ids, 1 / occurrences),
        "commonest_word_share": _greatest(ids, occurrences)
        / np.maximum(ids.lengths, 1),
    }
    for n in _WINDOW_WIDTHS:
        # An n-gram can only repeat if its (n-1)-gram prefix does.
        is_candidate = (occurrences > 1) & (remaining[starts] >= n)
        starts = starts[is_candidate]
        ngram_ids, _ = factorize_keys(
            ngram_ids[is_candidate] * len(words.vocabulary) + ids.values[starts + n - 1]
        )
        occurrences = np.bincount(ngram_ids)[ngram_ids]
        repeat_counts = np.diff(np.searchsorted(starts[occurrences > 1], ids.offsets))
        stats[f"repeated_{n}gram_share"] = repeat_counts / np.maximum(ids.lengths, 1)
    return stats


def _line_statistics(lines: Words) -> Statistics:
    sizes = _sizes(lines)
    line_counts = lines.ids.lengths
    return {
        "lines": line_counts,
        "mean_line_bytes": _mean_per_sequence(lines.ids, sizes),
        "longest_line_bytes": _greatest(lines.ids, sizes),
        "repeated_line_share": (line_counts - count_distinct_words(lines))
        / np.maximum(line_counts, 1),
    }


def compute_text_statistics(texts: Ragged) -> Statistics:
    """Return a mapping from statistic name to an array with one value per text.

    Words are lower-cased, empty lines are skipped, and 0/0 is treated as 0.
    """
    words = split_words(texts)
    lines = split_words(texts, _WITHIN_LINE, lower=False)
    return (
        _byte_statistics(texts)
        | _word_statistics(words)
        | _repetition_statistics(words)
        | _line_statistics(lines)
    )
