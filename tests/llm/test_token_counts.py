"""Test token counts against the tokenizers library."""

import json
import random
import string
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from seekframe.llm import token_counts, words
from seekframe.llm.queries import get_tokenizer_path
from seekframe.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpora import ODD_TEXTS, documents, collect_in_order, generate_prose


def assert_counts_match_library(spark, tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    rows = collect_in_order(
        count_tokens(documents(spark, texts), get_tokenizer_path(tokenizer_name)).drop(
            "text"
        )
    )
    for text, row in zip((text or "" for text in texts), rows, strict=True):
        assert (row.n_bytes, row.n_tokens) == (
            len(text.encode()),
            len(tokenizer.encode(text, add_special_tokens=False)),
        )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_match_reference_tokenizer(spark, name, monkeypatch):
    monkeypatch.setattr(token_counts, "SLICE_BYTES", 2000)
    monkeypatch.setattr(words, "MEMO_BYTES", 8000)
    rng = random.Random(4)
    fragments = [
        *"".join(filter(None, ODD_TEXTS)),
        "'s",
        "'ll",
        "<|endoftext|>",
        "  ",
        " \n",
        "aaa",
        "the",
    ]
    random_texts = ["".join(rng.choices(fragments, k=40)) for _ in range(600)]
    assert_counts_match_library(
        spark,
        name,
        [*ODD_TEXTS, *random_texts, *(generate_prose(300, seed) for seed in range(10))],
    )


def test_counts_are_exact_for_very_long_words(spark):
    rng = random.Random(5)
    alphabets = [string.ascii_lowercase, "ab", "aaaaaah", "!.", "o" * 60 + "lnh"]
    texts = ["".join(rng.choices(alphabet, k=100_000)) for alphabet in alphabets]
    assert_counts_match_library(
        spark,
        "word_bpe_49k.json",
        [*texts, "a" * 100_001, "ha" * 50_000, f"c{'o' * 999}l"],
    )


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(
        Path(get_tokenizer_path("word_bpe_49k.json")).read_text(encoding="utf-8")
    )
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="plain BPE"):
        TokenCounter(str(tmp_path / "random.json"))
