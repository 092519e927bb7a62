"""Test encoding and decoding against the sentencepiece library."""

import random
import string
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from seekframe.llm import lattice, sentence_pieces, words
from seekframe.llm.piece_model import PieceModel
from seekframe.llm.queries import PIECE_MODEL, get_tokenizer_path
from seekframe.llm.sentence_pieces import decode_pieces, encode_pieces
from tests.llm.corpora import ODD_TEXTS, documents, collect_in_order, generate_prose


def write_model(path, pieces, model_type):
    """Write a synthetic model file from ``(text, score, piece_type)`` tuples, with default whitespace handling."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    piece_messages = [
        encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )
        for text, score, piece_type in [("<unk>", 0, 2), ("<s>", 0, 3), *pieces]
    ]
    path.write_bytes(
        b"".join(piece_messages)
        + encode_field(2, bytes([0x18, model_type]))
        + encode_field(3, b"")
    )
    return str(path)


def assert_matches_sentencepiece(spark, path, texts):
    processor = SentencePieceProcessor(model_file=path)
    rows = collect_in_order(
        decode_pieces(encode_pieces(documents(spark, texts), path), path)
    )
    for text, row in zip(texts, rows, strict=True):
        ids = processor.encode(text or "")
        assert (row.ids, row.n_tokens, row.decoded) == (
            ids,
            len(ids),
            processor.decode(ids),
        )
    return rows


def test_encoding_matches_sentencepiece_and_round_trips(spark, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "SLICE_BYTES", 20_000)
    monkeypatch.setattr(sentence_pieces, "INDEXED_BYTES", 8000)
    monkeypatch.setattr(lattice, "REMEMBERED_PAIRS", 50_021)
    monkeypatch.setattr(words, "MEMO_BYTES", 30_000)
    rng = random.Random(7)
    fragments = [
        *"".join(filter(None, ODD_TEXTS)),
        *string.printable,
        "   ",
        "the",
        "ing",
        "====",
        "Привет",
    ]
    random_texts = ["".join(rng.choices(fragments, k=50)) for _ in range(400)]
    char_runs = [
        f"a{character * length}b" for character in " =-.a" for length in range(70)
    ]
    long_texts = [
        "x" * 100_001,
        "".join(rng.choices("etaoinshr", k=100_000)),
        generate_prose(20_000, 1),
    ]
    rows = assert_matches_sentencepiece(
        spark,
        get_tokenizer_path(PIECE_MODEL),
        [*ODD_TEXTS, *random_texts, *char_runs, *long_texts, "▁mark▁"],
    )
    assert [row.text for row in rows if row.decoded != (row.text or "")] == ["▁mark▁"]


@pytest.mark.parametrize("model_type", [1, 2], ids=["unigram", "bpe"])
def test_small_models_without_byte_fallback(spark, tmp_path, model_type):
    rng = random.Random(model_type)
    vocab = sorted(
        {
            *"ab▁é",
            *("".join(rng.choices("aab▁é", k=rng.randint(2, 4))) for _ in range(90)),
        }
    )
    path = write_model(
        tmp_path / "small.model",
        [(piece, -rng.randint(1, 60) / 4, 1) for piece in vocab],
        model_type,
    )
    assert_matches_sentencepiece(
        spark,
        path,
        ["".join(rng.choices("aaabbé  ?世", k=size % 40)) for size in range(500)],
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark):
    path = get_tokenizer_path(PIECE_MODEL)
    rng = random.Random(8)
    processor = SentencePieceProcessor(model_file=path)
    piece_ids = [
        processor.piece_to_id(piece)
        for piece in ["<unk>", "▁", "▁▁", "▁the", "in", "<0x20>", "<0xE4>", "<0xB8>"]
    ]
    sequences = [
        [1] * (size % 2) + rng.choices(piece_ids, k=size % 7) for size in range(300)
    ]
    df = spark.createDataFrame(
        enumerate([*sequences, None, [-1, None, 10**6]]), "row int, ids array<int>"
    )
    expected = [*map(processor.decode, sequences), "", processor.decode([0, 0, 0])]
    assert [
        row.decoded for row in collect_in_order(decode_pieces(df, path))
    ] == expected


def test_rejects_user_defined_pieces(tmp_path):
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel.load(
            write_model(tmp_path / "custom.model", [("▁", -1, 1), ("<tag>", 0, 4)], 1)
        )
