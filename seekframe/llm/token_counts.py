"""Count the tokens of a byte-level BPE tokenizer without materializing the token sequences.

The pre-tokens of a batch are stored in one ragged array. Each iteration merges the lowest-ranked pair of every
pre-token at once, and the number of remaining symbols is the token count. Each task caches counts per distinct word.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from seekframe.functions.arrays import mark_run_starts
from seekframe.llm.batches import (
    Columns,
    SliceFunction,
    text_bytes,
    with_computed_columns,
)
from seekframe.llm.ragged import Ragged, ranges
from seekframe.llm.words import (
    WordCache,
    to_bytes_list,
    byte_class,
    split_before,
    in_byte_class,
)

SLICE_BYTES = 2 << 20
_NO_MERGE = np.iinfo(np.int32).max
_BREAKS = byte_class(rb"[ \n]")
# Bytes that cannot be the last byte of a UTF-8 encoded whitespace character.
_ENDS_NO_SPACE = byte_class(rb"[^\x00-\x20\x80-\x8A\x9F\xA0\xA8\xA9\xAF]")
# Sample words with their leading whitespace, used to verify that a tokenizer processes each word independently.
_PROBE_WORDS = ["It's", " 12345", "  two.", "\n\nLines!?", "\nend", " \n "]


class MergeRules:
    """The ranked merges of a BPE vocabulary, vectorized over many sequences of token ids."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]):
        table = np.array(
            [
                (vocabulary[left], vocabulary[right], vocabulary[left + right])
                for left, right in merges
            ]
        )
        left, right, self._merged = table.T
        self._size = max(vocabulary.values()) + 1
        self._reach = max(map(len, vocabulary))
        ranks = np.arange(len(table))
        creation_ranks = np.full(self._size, -1)
        np.maximum.at(creation_ranks, self._merged, ranks)
        if (np.maximum(creation_ranks[left], creation_ranks[right]) >= ranks).any():
            raise ValueError(
                "every merge must rank after the merges that make its two parts"
            )
        pairs, first_ranks = np.unique(left * self._size + right, return_index=True)
        self._pairs = np.append(pairs, self._size**2)
        self._ranks = np.append(first_ranks, _NO_MERGE).astype(np.int32)

    def surviving_symbols(self, sequences: Ragged) -> np.ndarray:
        """Return the number of symbols left in each sequence after all merges are applied."""
        counts = sequences.lengths
        active = np.flatnonzero(counts > 1)
        symbols = sequences.take(active)
        ranks = self._ranks_at(symbols.values, np.arange(len(symbols.values)))
        while len(active):
            ranks[symbols.ends - 1] = _NO_MERGE
            merge_positions = self._due(symbols, ranks)
            merge_counts = np.diff(np.searchsorted(merge_positions, symbols.offsets))
            counts[active] -= merge_counts
            symbols.values[merge_positions] = self._merged[ranks[merge_positions]]
            ranks[merge_positions] = ranks[merge_positions - 1] = -1
            keep_mask = np.repeat(merge_counts > 0, symbols.lengths)
            keep_mask[merge_positions + 1] = False
            active = active[merge_counts > 0]
            symbols = Ragged.of_lengths(symbols.values[keep_mask], counts[active])
            ranks = ranks[keep_mask]
            changed = np.flatnonzero(ranks < 0)
            ranks[changed] = self._ranks_at(symbols.values, changed)
        return counts

    def _ranks_at(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        pairs = symbols[positions] * self._size + symbols.take(
            positions + 1, mode="clip"
        )
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NO_MERGE)

    def _due(self, symbols: Ragged, ranks: np.ndarray) -> np.ndarray:
        """Return the pair positions to merge in this iteration, taking every other overlapping pair from the left."""
        minima = np.flatnonzero(
            (ranks == self._lowest_in_reach(symbols, ranks)) & (ranks != _NO_MERGE)
        )
        run_start = np.maximum.accumulate(
            minima * mark_run_starts(minima - np.arange(len(minima)))
        )
        return minima[
            ((minima - run_start) % 2 == 0) & (ranks[run_start - 1] != ranks[run_start])
        ]

    def _lowest_in_reach(self, symbols: Ragged, ranks: np.ndarray) -> np.ndarray:
        """Return, for each position, the minimum rank in its tile and the adjacent tiles of the same sequence.

        A tile is as long as the longest token, so no merge outside this window can affect the position first. This
        keeps the number of iterations small for a pre-token of any length.
        """
        tile_counts = -(-symbols.lengths // self._reach)
        tile_indices = ranges(np.zeros_like(tile_counts), tile_counts)
        starts = np.repeat(symbols.starts, tile_counts) + tile_indices * self._reach
        tile_min = np.minimum.reduceat(ranks, starts)
        prev_min = np.where(tile_indices > 0, np.roll(tile_min, 1), _NO_MERGE)
        next_min = np.where(
            np.roll(tile_indices, -1) > 0, np.roll(tile_min, -1), _NO_MERGE
        )
        return np.repeat(
            np.minimum.reduce([tile_min, prev_min, next_min]),
            np.diff(starts, append=len(ranks)),
        )


class TokenCounter:
    """Token counter for a ``tokenizer.json`` file with a byte-level BPE model.

    Pre-tokens come from the file's own normalizer and pre-tokenizer. Settings that would make the counts differ from
    those of the ``tokenizers`` library raise ``ValueError``.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        if model["type"] != "BPE" or any(
            map(model.get, ["dropout", "continuing_subword_prefix", "ignore_merges"])
        ):
            raise ValueError("only plain BPE models are supported")
        unsupported = [
            "single_word",
            "lstrip",
            "rstrip",
            *(["normalized"] if config["normalizer"] else []),
        ]
        if any(
            any(map(token.get, unsupported)) or re.search("[ \n]", token["content"])
            for token in added_tokens
        ):
            raise ValueError(
                "added tokens must be matched literally and hold no white space"
            )
        self._added = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._front_end = json.dumps(
            {
                **config,
                "added_tokens": [],
                "model": {**model, "vocab": {}, "merges": []},
            }
        )

        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        alphabet = ByteLevel.alphabet()
        split = self._splitter()
        per_word_tokens = list(chain.from_iterable(map(split, _PROBE_WORDS)))
        if per_word_tokens != split("".join(_PROBE_WORDS)) or not set(
            "".join(split("世"))
        ) <= set(alphabet):
            raise ValueError(
                "the pre-tokenizer must be byte-level and split at white space"
            )
        self._first_symbols = np.zeros((2, max(map(ord, alphabet)) + 1), np.int64)
        for char in alphabet:
            self._first_symbols[:, ord(char)] = (
                vocabulary[char],
                vocabulary[char + suffix],
            )
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._rules = MergeRules(vocabulary, merges)

    def _splitter(self) -> Callable[[str], list[str]]:
        tokenizer = Tokenizer.from_str(self._front_end)
        if tokenizer.pre_tokenizer is None:
            raise ValueError("the tokenizer has no pre-tokenizer")
        normalize = (
            str if tokenizer.normalizer is None else tokenizer.normalizer.normalize_str
        )
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        return lambda text: [token for token, _ in pre_tokenize(normalize(text))]

    def _count_words(
        self, split: Callable[[str], list[str]], words: pa.Array
    ) -> pa.Array:
        split_on_added_tokens = re.compile(
            "|".join(map(re.escape, self._added)) or "(?!)"
        ).split
        pre_tokens = []
        offsets = [0]
        added_token_counts = []
        for word in to_bytes_list(words):
            segments = split_on_added_tokens(word.decode(errors="replace"))
            for segment in segments:
                pre_tokens += split(segment)
            offsets.append(len(pre_tokens))
            added_token_counts.append(len(segments) - 1)
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), np.uint32)
        symbols = Ragged.of_lengths(
            self._first_symbols[0, code_points],
            np.fromiter(map(len, pre_tokens), np.int64),
        )
        symbols.values[symbols.ends - 1] = self._first_symbols[
            1, code_points[symbols.ends - 1]
        ]
        counts = Ragged(self._rules.surviving_symbols(symbols), np.array(offsets))
        return pa.array(
            counts.sums(counts.values) + np.array(added_token_counts, np.int64)
        )

    def start_task(self) -> SliceFunction:
        """Return a function that counts the tokens in a slice of texts, caching per-word counts across calls."""
        count_word_tokens = WordCache(partial(self._count_words, self._splitter()))

        def count_slice(texts: Ragged) -> Columns:
            split_mask = in_byte_class(texts.values, _BREAKS) & np.roll(
                in_byte_class(texts.values, _ENDS_NO_SPACE), 1
            )
            words = split_before(texts, split_mask)
            return {
                "n_bytes": texts.lengths,
                "n_tokens": words.sums(count_word_tokens(words.values).to_numpy()),
            }

        return count_slice


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns, matching the ``tokenizers`` library for the given JSON file.

    No BOS or EOS token is added, and there is no truncation or padding. A special token inside a text counts as one
    token. The file is read on the driver, so executors do not need a copy.
    """
    start_task = TokenCounter(tokenizer_path).start_task
    return with_computed_columns(
        docs, text_bytes(), "n_bytes long, n_tokens long", start_task, SLICE_BYTES
    )
