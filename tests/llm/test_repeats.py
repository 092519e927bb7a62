"""Test matching statistics and exact substring deduplication against brute force."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seekframe.llm import blocks, repeats
from seekframe.llm.ragged import Ragged
from seekframe.llm.repeats import remove_repeats
from seekframe.llm.run_index import RunIndex
from tests.llm.corpora import ODD_TEXTS, documents, collect_in_order, generate_prose

STRINGS = st.lists(st.text("abc", max_size=25), max_size=6)


def to_ragged(strings):
    return Ragged.of_lengths(
        np.fromiter(map(ord, "".join(strings)), int),
        np.fromiter(map(len, strings), int),
    )


def expected_removals(texts, ids, min_length):
    encoded_texts = [(text or "").encode() for text in texts]
    first_doc_id = {}
    for doc_id, data in sorted(
        (doc_id, data)
        for doc_id, data in zip(ids, encoded_texts, strict=True)
        if doc_id is not None
    ):
        for start in range(len(data) - min_length + 1):
            first_doc_id.setdefault(data[start : start + min_length], doc_id)
    for doc_id, data in zip(ids, encoded_texts, strict=True):
        mask = bytearray(len(data))
        for start in range(0 if doc_id is None else len(data) - min_length + 1):
            if first_doc_id[data[start : start + min_length]] < doc_id:
                mask[start : start + min_length] = b"\1" * min_length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, mask, strict=True) if not is_removed
        )
        yield len(data), sum(mask), [
            match.span() for match in re.finditer(b"\1+", mask)
        ], kept_bytes


def assert_exact_removals(spark, texts, ids, min_length=50):
    result = collect_in_order(remove_repeats(documents(spark, texts, ids), min_length))
    for row, expected in zip(
        result, expected_removals(texts, ids, min_length), strict=True
    ):
        assert (row.n_bytes, row.n_removed, row.removed, row.kept_bytes) == expected


@settings(deadline=None, database=None, max_examples=300)
@given(STRINGS, st.lists(st.text("abcd", max_size=25), max_size=6))
def test_matching_statistics_return_longest_match_lengths(corpus, patterns):
    patterns = [*patterns, *corpus, *(f"{text[1:]}ab" for text in corpus)]
    expected = [
        sum(
            any(pattern[start:end] in text for text in corpus)
            for end in range(start + 1, len(pattern) + 1)
        )
        for pattern in patterns
        for start in range(len(pattern))
    ]
    assert (
        RunIndex(to_ragged(corpus)).matching_statistics(to_ragged(patterns)).tolist()
        == expected
    )


def test_duplicate_texts_do_not_increase_run_count():
    text = generate_prose(100, 1)
    assert RunIndex(to_ragged([text] * 50)).runs == RunIndex(to_ragged([text])).runs


@pytest.mark.parametrize("size, hot_above", [(50, 10_000), (50, 3), (16, 6)])
def test_removals_match_brute_force(spark, small_blocks, monkeypatch, size, hot_above):
    monkeypatch.setattr(repeats, "HOT_ANCHOR_DOCUMENTS", hot_above)
    monkeypatch.setattr(repeats, "FRAGMENTS_PER_SHARD", 2000)
    monkeypatch.setattr(repeats, "FRAGMENTS_PER_INDEX", 500)
    rng = random.Random(size)
    source = generate_prose(400, 1)

    def random_excerpt():
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(size - 10, 3 * size)]

    texts = [
        f"{generate_prose(5, seed)}{random_excerpt()}{random_excerpt()}"
        for seed in range(120)
    ]
    texts += ["".join(rng.choices(["a" * 9, "ab", "\0" * 20], k=30)) for _ in range(20)]
    texts += [*ODD_TEXTS, *ODD_TEXTS, source, source]
    texts += ["x" * length for length in (size - 1, size, size, size + 1, 900)]
    ids = [
        rng.choice([None, 5, -(2**62), *rng.sample(range(-500, 500), 20)])
        for _ in texts
    ]
    assert_exact_removals(spark, texts, ids, size)


def test_removals_match_brute_force_when_most_blocks_share_boilerplate(
    spark, small_blocks, monkeypatch
):
    monkeypatch.setattr(blocks, "MAX_ASKERS", 20)
    boilerplate = generate_prose(30, 1)
    rare_passage = generate_prose(30, 2)
    texts = [
        f"{generate_prose(60, seed)} {boilerplate[seed % 7 :]} {rare_passage * (seed % 40 == 0)}"
        for seed in range(10, 400)
    ]
    assert_exact_removals(
        spark, texts, random.Random(1).sample(range(1000), len(texts))
    )


def test_finds_repeats_at_end_of_long_texts(spark):
    long_text = generate_prose(60_000, 2)
    assert_exact_removals(
        spark,
        [
            long_text,
            f"{generate_prose(30_000, 3)} {long_text[-70:]}",
            long_text[:200_000] + long_text[200_001:],
        ],
        [0, 1, 2],
    )


def test_ignores_matches_spanning_documents_or_within_one_document(spark):
    first = generate_prose(20, 4)
    second = generate_prose(20, 5)
    texts = [first, second, first[-30:] + second[:30], generate_prose(30, 6) * 3]
    assert [
        row.n_removed
        for row in remove_repeats(documents(spark, texts, partitions=1)).collect()
    ] == [0] * 4


def test_whole_characters_option_preserves_valid_utf8(spark):
    shared = "0123456789" * 6
    result = remove_repeats(
        documents(spark, [f"é{shared}ä", f"<ĩ{shared}ö>"]), whole_characters=True
    )
    assert [row.kept_bytes.decode() for row in collect_in_order(result)] == [
        f"é{shared}ä",
        "<>",
    ]
