"""Test word statistics against a brute-force reference, and compression bands on synthetic clean and corrupted texts."""

import base64
import random
import re
from collections import Counter

import numpy as np
import pytest
import zstandard

from seekframe.llm.quality import assess_quality, fit_bands
from tests.llm.corpora import ODD_TEXTS, documents, collect_in_order, generate_prose


def word_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def random_text(num_words, seed):
    rng = random.Random(seed)
    return " ".join(
        base64.b85encode(rng.randbytes(24)).decode() for _ in range(num_words)
    )


def counter_lines(num_lines):
    return "\n".join(
        f"status=unchanged;retries=none;queue=empty;worker=idle;tick={tick}"
        for tick in range(num_lines)
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(2)
    small_alphabet_texts = [
        "".join(rng.choices(["a", "A", "é", " ", " ", "\n", "#"], k=size))
        for size in range(0, 400, 7)
    ]
    texts = [
        *ODD_TEXTS,
        *small_alphabet_texts,
        generate_prose(60, 1),
        generate_prose(60, 1),
        "a a a a",
        generate_prose(200_000, 3),
    ]
    for text, row in zip(
        texts,
        collect_in_order(assess_quality(documents(spark, texts)).drop("text")),
        strict=True,
    ):
        actual = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
            row.base_failed,
        )
        assert actual == word_statistics(text or "")
        assert not (row.kept and row.base_failed)
        data = (text or "").encode()
        assert row.compression_ratio == (
            len(zstandard.compress(data, 3)) / len(data) if data else 1
        )


def test_keeps_prose_of_varying_lengths(spark):
    texts = [
        generate_prose(num_words, seed)
        for num_words in (50, 80, 300, 2000, 30_000)
        for seed in range(4)
    ]
    assert all(
        row.kept
        for row in assess_quality(documents(spark, texts)).select("kept").collect()
    )


def test_reports_each_rejection_reason(spark):
    cases = {
        generate_prose(49, 1): "too few words",
        "buy it now " * 40: "repeated words",
        counter_lines(200): "repetitive",
        random_text(200, 1): "incompressible",
        f"{counter_lines(150)}\n{random_text(250, 2)}": "bad chunks",
        f"{generate_prose(6000, 4)} {random_text(80, 3)}": None,
    }
    assert {
        row.text: row.rejected_for
        for row in assess_quality(documents(spark, list(cases))).collect()
    } == cases


def test_assesses_final_chunk_of_long_text(spark):
    [row] = assess_quality(
        documents(spark, [f"{generate_prose(5000, 5)} {random_text(70, 5)}"])
    ).collect()
    assert row.n_chunks == -(-len(row.text.encode()) // 2048)
    assert (row.n_repetitive_chunks, row.n_incompressible_chunks > 0) == (0, True)


def varied_prose():
    return [generate_prose(int(100 * 1.01**seed), seed) for seed in range(300)]


def test_bands_adapt_to_corpus(spark):
    # Synthetic data: prose corrupted by inserting symbols after every word.
    corrupted_texts = [
        generate_prose(num_words, 1).replace(" ", "######## ")
        for num_words in (200, 500, 1200)
    ]
    clean_texts = [*varied_prose(), generate_prose(100_000, 1)]
    rows = collect_in_order(
        assess_quality(
            documents(
                spark, [*corrupted_texts, *clean_texts, *["buy it now " * 300] * 500]
            )
        ).drop("text")
    )
    assert [row.rejected_for for row in rows[:-500]] == ["repetitive"] * len(
        corrupted_texts
    ) + [None] * len(clean_texts)


def test_near_duplicates_do_not_skew_band_for_their_length(spark):
    # Synthetic data: near duplicates of a single corrupted text.
    duplicate_texts = [
        f"{generate_prose(250, 1).replace(' ', '######## ')} {i}" for i in range(100)
    ]
    clean_texts = varied_prose()
    rows = collect_in_order(
        assess_quality(documents(spark, [*duplicate_texts, *clean_texts])).drop("text")
    )
    assert [row.kept for row in rows] == [False] * len(duplicate_texts) + [True] * len(
        clean_texts
    )


def interpolate_limits(bands, length):
    lengths, *limits = zip(*bands, strict=True)
    return [np.interp(np.log(length), np.log(lengths), limit) for limit in limits]


def test_bands_narrow_gradually_as_corpus_grows(spark):
    texts = [generate_prose(300, seed) for seed in range(300)]
    lower_bounds = [
        interpolate_limits(fit_bands(documents(spark, texts[:size])).bands, 1800)[0]
        for size in (0, 1, 29, 30, 300)
    ]
    assert (
        lower_bounds == pytest.approx(sorted(lower_bounds), abs=0.002)
        and lower_bounds[-1] > lower_bounds[0] + 0.15
    )
    assert (
        lower_bounds[1] - lower_bounds[0] < 0.01
        and lower_bounds[3] - lower_bounds[2] < 0.01
    )


def test_small_batch_with_prefitted_bands_matches_brute_force(spark):
    rules = fit_bands(documents(spark, varied_prose()))

    def is_within_band(data, bands):
        low, high = interpolate_limits(bands, len(data))
        return low <= len(zstandard.compress(data, 3)) / len(data) <= high

    def is_kept(text):
        data = text.encode()
        chunks = (
            [data[: start + 2048][-2048:] for start in range(0, len(data), 2048)]
            if len(data) > 2048
            else []
        )
        bad_chunk_count = sum(
            not is_within_band(chunk, rules.chunk_bands) for chunk in chunks
        )
        return (
            not word_statistics(text)[-1]
            and is_within_band(data, rules.bands)
            and 4 * bad_chunk_count <= len(chunks)
        )

    # Synthetic data: prose with increasing levels of corruption.
    texts = [
        generate_prose(num_words, 9).replace(" ", "######## ", num_words * level // 8)
        for num_words in (60, 900)
        for level in range(9)
    ]
    texts += [
        f"{generate_prose(1500, 8)} {random_text(num_words, 1)}"
        for num_words in range(0, 200, 20)
    ] + [""]
    kept_flags = [
        row.kept
        for row in collect_in_order(assess_quality(documents(spark, texts), rules))
    ]
    assert kept_flags == list(map(is_kept, texts)) and set(kept_flags) == {True, False}
