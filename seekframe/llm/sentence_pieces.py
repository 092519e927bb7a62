"""SentencePiece encoding and decoding, with suffix-array matching in the encoder.

The uncached words of a batch are concatenated and indexed with a suffix array. A binary search per piece finds all of
its occurrences, which form the edges of a ``Lattice``. The edges are sorted by position and relaxed. For both unigram
and BPE models, the ids match those of the ``sentencepiece`` library, which is used only to normalise the text.
"""

from __future__ import annotations

import re
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from seekframe.llm.batches import Columns, text_bytes, with_computed_columns
from seekframe.llm.lattice import UnigramRule, BpeRule, Lattice
from seekframe.llm.piece_model import BYTE, CONTROL, NORMAL, SPACE_MARK, PieceModel
from seekframe.llm.ragged import Ragged, ranges
from seekframe.llm.suffix_array import SuffixArray
from seekframe.llm.words import WordCache, to_bytes_list, split_before

SLICE_BYTES = 4 << 20
INDEXED_BYTES = 1 << 19
# Word separator. This byte never occurs in valid UTF-8, so no piece can match across two words.
_WORD_END = 0xFF


class _Encoder:
    """A per-task encoder that caches encoded words."""

    def __init__(self, model: PieceModel, rule: UnigramRule | BpeRule):
        self._rule = rule
        self._unknown = model.unknown_id
        self._normal = model.ids_of(NORMAL)
        surfaces = Ragged.of_bytes(pa.array(model.surfaces))
        self._patterns = surfaces.take(self._normal)
        self._is_character = self._patterns.sums(self._patterns.values >> 6 != 2) == 1
        # Split words at byte pairs that end in an ASCII character and occur in no piece, e.g. a letter and a space.
        self._separates = np.zeros((256, 256), bool)
        self._separates[:, :128] = True
        pair_starts = np.flatnonzero(self._patterns.remaining() > 1)
        self._separates[
            self._patterns.values[pair_starts], self._patterns.values[pair_starts + 1]
        ] = False
        # Out-of-vocabulary text is traversed on single-byte edges with the unknown id.
        self._sizes = np.where(model.kinds == NORMAL, surfaces.lengths, 1)
        self._byte_ids = np.full(256, self._unknown)
        self._byte_ids[surfaces.take(model.ids_of(BYTE)).values] = model.ids_of(BYTE)
        self._normalize = SentencePieceProcessor(model_proto=model.content).normalize
        self._encode_words = WordCache(self._encode_new_words)

    def __call__(self, texts: Ragged) -> Columns:
        normalized = [
            self._normalize(text).replace(SPACE_MARK, b" ")
            for text in to_bytes_list(texts.to_binary())
        ]
        texts = Ragged.of_bytes(pa.array(normalized, pa.large_binary()))
        words = split_before(
            texts,
            self._separates.take(
                np.roll(texts.values, 1).astype(np.uint16) << 8 | texts.values
            ),
        )
        ids_per_word = Ragged.of_lists(self._encode_words(words.values))
        ids = Ragged(ids_per_word.values, ids_per_word.offsets[words.offsets])
        if (is_unknown := ids.values == self._unknown).any():
            # Without byte fallback, consecutive unknown ids collapse into one token.
            ids = ids.where(
                ~(is_unknown & np.roll(is_unknown, -1) & (ids.remaining() > 1))
            )
        return {"ids": ids.to_lists(), "n_tokens": ids.lengths}

    def _encode_new_words(self, words: pa.Array) -> pa.Array:
        encoded = [
            self._best_paths(batch).to_lists()
            for batch in Ragged.of_bytes(words).slices(INDEXED_BYTES)
        ]
        return pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks()

    def _best_paths(self, words: Ragged) -> Ragged:
        text = np.insert(words.values, words.ends, _WORD_END)
        lattice = self._lattice(text)
        last_piece = self._rule.relax(lattice)
        ends = lattice.path(last_piece)
        ids, last_bytes = last_piece[ends], text[ends - 1]
        ids = np.where(ids == self._unknown, self._byte_ids[last_bytes], ids).astype(
            np.int32
        )
        return Ragged(
            ids, np.append(0, np.flatnonzero(last_bytes == _WORD_END) + 1)
        ).where(last_bytes != _WORD_END)

    def _lattice(self, text: np.ndarray) -> Lattice:
        """Build a lattice with one edge per piece occurrence and one per byte of each out-of-vocabulary character."""
        patterns = self._patterns
        index = SuffixArray(text, depth=int(self._sizes.max()))
        starts = index.positions(
            *index.find(patterns.values, patterns.starts, patterns.lengths)
        )
        char_starts = starts.take(np.flatnonzero(self._is_character))
        is_unknown = np.ones(len(text), bool)
        char_lengths = np.repeat(
            patterns.lengths[self._is_character], char_starts.lengths
        )
        is_unknown[ranges(char_starts.values, char_lengths)] = False
        piece_ids = np.repeat(
            np.append(self._normal, self._unknown),
            np.append(starts.lengths, is_unknown.sum()),
        )
        return Lattice(
            np.append(starts.values, np.flatnonzero(is_unknown)),
            piece_ids,
            self._sizes,
            len(text),
        )


class _Decoder:
    """Concatenates the surface forms of piece ids and strips the leading space added during encoding."""

    def __init__(self, model: PieceModel):
        self._model = model
        leading_surfaces = [
            (
                surface.removeprefix(b" ")
                if kind == NORMAL and (model.adds_space or model.trims_spaces)
                else surface
            )
            for surface, kind in zip(model.surfaces, model.kinds, strict=True)
        ]
        self._surfaces = pa.array(model.surfaces + leading_surfaces, pa.large_binary())
        self._opens_text = (
            np.array(list(map(bool, leading_surfaces)))
            if model.trims_spaces
            else model.kinds != CONTROL
        )

    def __call__(self, rows: Ragged) -> Columns:
        vocab_size = len(self._model.surfaces)
        ids = np.where(
            (rows.values >= 0) & (rows.values < vocab_size),
            rows.values,
            self._model.unknown_id,
        ).astype(np.int32)
        start_candidates = np.append(np.flatnonzero(self._opens_text[ids]), len(ids))
        text_starts = start_candidates[np.searchsorted(start_candidates, rows.starts)]
        ids[
            ranges(rows.starts, np.minimum(text_starts + 1, rows.ends) - rows.starts)
        ] += vocab_size
        piece_bytes = Ragged.of_bytes(self._surfaces.take(ids))
        texts = Ragged(
            piece_bytes.values, piece_bytes.offsets[rows.offsets]
        ).to_binary()
        try:
            return {"decoded": texts.cast(pa.string())}
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in to_bytes_list(texts)
            )
            return {
                "decoded": pa.array(
                    [re.sub("[\udc80-\udcff]", "�", text) for text in escaped]
                )
            }


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Tokenize each text, adding its piece ``ids`` and their count ``n_tokens``.

    No BOS or EOS ids are added, and an empty text has no tokens. The model file is read on the driver, so executors do
    not need a copy.
    """
    model = PieceModel.load(model_path)
    encoder_factory = partial(
        _Encoder, model, BpeRule(model) if model.is_bpe else UnigramRule(model)
    )
    return with_computed_columns(
        docs,
        text_bytes(),
        "ids array<int>, n_tokens long",
        encoder_factory,
        SLICE_BYTES,
    )


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode the ``ids`` column into a new ``decoded`` column. A null list decodes to an empty string.

    Control ids produce no text, null and out-of-vocabulary ids are treated as the unknown piece, and each invalid
    UTF-8 byte is replaced with U+FFFD.
    """
    return with_computed_columns(
        encoded_df,
        F.col("ids"),
        "decoded string",
        partial(_Decoder, PieceModel.load(model_path)),
    )
