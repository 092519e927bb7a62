"""Test benchmark overlap detection against a brute-force reference. All benchmark items are synthetic."""

import random
from itertools import pairwise

import pytest

from seekframe.llm import decontamination
from seekframe.llm.decontamination import find_contamination, find_longest_matches
from tests.llm.corpora import (
    ODD_TEXTS,
    documents,
    collect_in_order,
    lower_words,
    generate_prose,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def expected_overlap(text, items, ngram_size):
    words = lower_words(text, WORD_PATTERN)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = lower_words(item_text, WORD_PATTERN)
        size = min(ngram_size, len(item_words))
        item_ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
            if size
        }
        for start in range(len(words)):
            if tuple(words[start : start + size]) in item_ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.update([] if item_id is None else [str(item_id)])
    return (
        len(words),
        len(matched_positions),
        sorted(matched_ids),
        bool(matched_positions),
    )


@pytest.fixture(params=["one block", "many blocks and shards"])
def block_sizes(request, monkeypatch):
    if request.param != "one block":
        monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", 400)
        monkeypatch.setattr(decontamination, "SHARD_BYTES", 700)
        monkeypatch.setattr(decontamination, "OCCURRENCES_AT_ONCE", 5)
        monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 3)


def test_contamination_matches_brute_force(spark, block_sizes):
    rng = random.Random(3)
    leaked_text = generate_prose(25, 7)
    items = [
        (item_id, " ".join(rng.choices("abc", k=size)))
        for item_id, size in enumerate([5, 9, 10, 11, 30, 60])
    ]
    items += [
        (10, leaked_text),
        (10, leaked_text),
        (9, leaked_text),
        (None, "two words"),
        (20, None),
        (21, "?!"),
        (22, "z " * 40),
    ]
    texts = [" ".join(rng.choices("abc", k=size)) for size in range(0, 3000, 100)]
    fragments = leaked_text.split()[:6], leaked_text.split()[6:12]
    texts += [
        *ODD_TEXTS,
        f"{generate_prose(30, 1)} {leaked_text.replace(' ', ' - ')} end",
        *map(" ".join, fragments),
        "Z," * 20_000,
    ]
    result = collect_in_order(
        find_contamination(
            documents(spark, texts, partitions=1), benchmark(spark, items)
        )
    )
    assert [
        (row.n_words, row.n_hit, row.item_ids, row.contaminated) for row in result
    ] == [expected_overlap(text, items, 10) for text in texts]
    assert (result[-4].passages, result[-4].item_ids) == ([(30, 55)], ["10", "9"])
    assert all(
        left.end < right.start
        for row in result
        for left, right in pairwise(row.passages)
    )


def test_items_with_shared_prefix_do_not_duplicate_passages(spark):
    prefix = " ".join(f"stem{i}" for i in range(14))
    items = benchmark(
        spark, [(item_id, f"{prefix} question{item_id}") for item_id in range(2000)]
    )
    result_df = find_contamination(
        documents(spark, [f"{prefix} other " * 1000, *[prefix] * 200], partitions=1),
        items,
    )
    metrics = collect_in_order(
        result_df.selectExpr("size(passages)", "n_hit", "size(item_ids)", "row")
    )
    assert [row[:3] for row in metrics] == [(1000, 14_000, 2000)] + [
        (1, 14, 2000)
    ] * 200


def test_empty_benchmark_flags_no_documents(spark):
    [row] = find_contamination(
        documents(spark, ["some words"]), benchmark(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (2, 0, [], False)


def test_finds_longest_match_per_item(spark, block_sizes):
    long_text = f"{generate_prose(200, 1)} the quick red fox sleeps"
    texts = ["red fox", long_text, "a quick red fox; QUICK red fox", "jay, blue", None]
    items = [(1, "one quick red fox jumps"), (2, "blue jay"), (3, "unheard"), (4, None)]
    matches_df = find_longest_matches(
        documents(spark, texts, ids=[1, 9, 5, 7, 8]), benchmark(spark, items)
    )
    assert sorted(matches_df.collect()) == [("1", 3, 5, 1, 1), ("2", 1, 7, 0, 1)]
