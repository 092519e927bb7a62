"""Test backoff automaton scores against the interpolation formula computed from raw n-gram counts."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import functions as F

from seekframe.llm import language_model
from seekframe.llm.automaton import ROOT, BackoffAutomaton, NGrams
from seekframe.llm.blocks import BlockStore
from seekframe.llm.language_model import STRENGTHS, Smoothing, score_documents
from seekframe.llm.ngram_counts import CorpusCounts, _ShardedNGrams, count_ngrams
from seekframe.llm.ragged import Ragged
from tests.llm.corpora import (
    ODD_TEXTS,
    documents,
    collect_in_order,
    lower_words,
    generate_prose,
)


def ngrams(text, order):
    """Return a (history, token) pair for each token in the text, including the end marker."""
    tokens = ["\tbegin", *lower_words(text), "\tend"]
    return [
        (tuple(tokens[max(0, i - order + 1) : i]), tokens[i])
        for i in range(1, len(tokens))
    ]


def expected_scores(texts, training_texts, smoothing):
    pairs = [
        (history[start:], token)
        for text in training_texts
        for history, token in ngrams(text, smoothing.order)
        for start in range(len(history) + 1)
    ]
    counts = Counter(pairs)
    context_counts = Counter(history for history, _ in pairs)
    follower_counts = Counter(history for history, _ in counts)
    unigram_mass = context_counts[()] + sum(not history for history, _ in counts) + 1

    def probability(history, token):
        if not history:
            return (counts[(), token] + 1) / unigram_mass
        backoff_mass = smoothing.strength * max(follower_counts[history], 1)
        return (
            counts[history, token] + backoff_mass * probability(history[1:], token)
        ) / (context_counts[history] + backoff_mass)

    for text in texts:
        text_ngrams = ngrams(text, smoothing.order)
        base_score = sum(math.log10(probability((), token)) for _, token in text_ngrams)
        score = sum(math.log10(probability(*ngram)) for ngram in text_ngrams)
        yield len(text_ngrams), sum(
            counts[(), token] > 0 for _, token in text_ngrams
        ), context_counts[()], base_score, score


@pytest.mark.parametrize("order", [1, 3, 5])
def test_scores_match_interpolation_formula(spark, small_blocks, order):
    texts = [
        *ODD_TEXTS,
        *ODD_TEXTS,
        *(generate_prose(150, seed % 20) for seed in range(30)),
        "la " * 3000,
        generate_prose(5000, 1),
    ]
    smoothing = Smoothing(order, strength=16)
    scored = collect_in_order(
        score_documents(documents(spark, texts), F.col("doc_id") % 3 > 0, smoothing)
    )
    training_texts = [text for i, text in enumerate(texts) if i % 3]
    for row, expected in zip(
        scored, expected_scores(texts, training_texts, smoothing), strict=True
    ):
        assert (
            row.n_tokens,
            row.n_known,
            row.train_tokens,
            row.base_score,
            row.score,
        ) == pytest.approx(expected, 1e-9)


def test_backoff_weight_depends_on_distinct_follower_count(spark, small_blocks):
    training_texts = ["steady same"] * 600 + [f"varied w{i % 200}" for i in range(600)]
    docs = documents(spark, ["steady unseen", "varied unseen", *training_texts])
    steady, varied = collect_in_order(
        score_documents(docs, F.col("doc_id") > 1, Smoothing(order=2, strength=1))
    )[:2]
    assert 10 ** (varied.score - steady.score) == pytest.approx((200 / 800) / (1 / 601))


def test_transition_probabilities_sum_to_one_in_every_state():
    texts = Ragged.of_bytes(pa.array(["a b a b c", "", "b a c c a b", "unseen a b"]))
    grams = NGrams.of(texts, np.array([True, True, True, False]), order=3)
    unigram_counts = grams.counts[grams.levels[0]]
    backoff_mass = Smoothing(strength=[16, 2]).reserve(
        grams, grams.followers(grams.counts > 0)
    )
    automaton = BackoffAutomaton(
        grams, grams.counts, unigram_counts.sum() + len(unigram_counts), backoff_mass
    )
    tokens, states = np.arange(len(unigram_counts)), {ROOT}
    for _ in range(3):
        transitions = [
            automaton.step(np.full(len(tokens), state), tokens) for state in states
        ]
        assert [
            (10**log_probs).sum() for log_probs, _ in transitions
        ] == pytest.approx([1] * len(states))
        states = {state for _, next_states in transitions for state in next_states}
    assert len(states) > len(tokens)


def test_shuffling_held_out_text_increases_perplexity(spark):
    rng = random.Random(6)
    phrases = [generate_prose(8, seed) for seed in range(30)]
    texts = [" ".join(rng.choices(phrases, k=10)) for _ in range(100)]
    texts[0] = " ".join(rng.sample(texts[1].split(), 80))
    shuffled, fluent = collect_in_order(
        score_documents(documents(spark, texts), F.col("doc_id") > 1)
    )[:2]
    assert shuffled.base_score == pytest.approx(fluent.base_score)
    assert fluent.perplexity * 10 < shuffled.perplexity


def test_all_tokens_are_unknown_without_training_rows(spark):
    [row] = score_documents(
        documents(spark, ["a b"]), F.lit(None).cast("boolean")
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (
        3,
        0,
        0,
        0,
        0,
    )


def test_tunes_smoothing_strength_to_corpus(spark):
    rng = random.Random(7)
    phrases = [generate_prose(8, seed) for seed in range(400)]
    predictable = [" ".join(rng.choices(phrases, k=10)) for _ in range(200)]
    shuffled = [
        " ".join(rng.choices(" ".join(phrases).split(), k=80)) for _ in range(200)
    ]
    for texts, suboptimal_strength in ((predictable, 16), (shuffled, 1)):
        rows = collect_in_order(
            score_documents(documents(spark, texts), F.col("doc_id") >= 20)
        )[:20]
        baseline_scores = expected_scores(
            texts[:20], texts[20:], Smoothing(strength=suboptimal_strength)
        )
        assert sum(row.score for row in rows) > 0.98 * sum(
            score for *_, score in baseline_scores
        )


def best_smoothing_strengths(training_texts):
    """Return the pair of strengths that maximizes the leave-one-out trigram likelihood of the training tokens."""
    trigram_counts = Counter(
        ngram for text in training_texts for ngram in ngrams(text, 3)
    )
    pairs = [
        (history[start:], token)
        for history, token in trigram_counts.elements()
        for start in range(len(history) + 1)
    ]
    counts = Counter(pairs)
    context_counts = Counter(history for history, _ in pairs)
    follower_counts = Counter(history for history, _ in counts)

    def probability(history, token, strengths):
        count = counts[history, token] - 1
        total = context_counts[history] - 1
        distinct_followers = follower_counts[history] - (count == 0)
        if not history:
            return (count + 1) / (total + distinct_followers + 1)
        backoff_mass = strengths[len(history) - 1] * max(distinct_followers, 1)
        return (count + backoff_mass * probability(history[1:], token, strengths)) / (
            total + backoff_mass
        )

    def log_likelihood(strengths):
        return sum(
            count * math.log(probability(*ngram, strengths))
            for ngram, count in trigram_counts.items()
        )

    return max(product(STRENGTHS, repeat=2), key=log_likelihood)


@pytest.mark.parametrize("partitions", [1, 7])
def test_tunes_smoothing_strengths_on_all_training_tokens(
    spark, small_blocks, partitions
):
    rng = random.Random(8)
    phrases = [generate_prose(4, seed) for seed in range(300)]
    texts = [generate_prose(120, seed) for seed in range(50)] + [
        " ".join(rng.choices(phrases, k=20)) for _ in range(40)
    ]
    docs = documents(spark, texts).repartition(partitions)
    is_training = F.col("doc_id") >= 5
    expected = collect_in_order(
        score_documents(
            docs, is_training, Smoothing(strength=best_smoothing_strengths(texts[5:]))
        )
    )
    scored = collect_in_order(score_documents(docs, is_training))
    assert [row.score for row in scored] == pytest.approx(
        [row.score for row in expected], 1e-9
    )


def score_and_count_lookups(spark, monkeypatch, docs):
    """Return the scored rows and the number of n-gram count lookups per block."""
    lookups = spark.sparkContext.accumulator(
        Counter(), AddingAccumulatorParam(Counter())
    )

    class CorpusCountsSpy(CorpusCounts):
        def of(self, grams, block, responses):
            lookups.add(Counter([block.number]))
            return CorpusCounts.of(self, grams, block, responses)

    def count_ngrams_with_spy(*args):
        counts, responses = count_ngrams(*args)
        return CorpusCountsSpy(**vars(counts)), responses

    with monkeypatch.context() as patch:
        patch.setattr(language_model, "count_ngrams", count_ngrams_with_spy)
        return sorted(
            score_documents(docs).collect(), key=lambda row: row.doc_id
        ), list(lookups.value.values())


def test_rescores_only_blocks_with_different_optimal_strengths(
    spark, small_blocks, monkeypatch
):
    texts = [
        " ".join(f"of the w{doc_idx}_{word_idx}" for word_idx in range(50))
        for doc_idx in range(150)
    ] + ["la " * 1500] * 3
    docs = documents(spark, texts)
    expected = collect_in_order(
        score_documents(
            docs, smoothing=Smoothing(strength=best_smoothing_strengths(texts))
        )
    )
    scored, lookups = score_and_count_lookups(spark, monkeypatch, docs)
    assert scored == expected
    assert set(lookups) == {1, 2} and lookups.count(1) > 5 * lookups.count(2)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_tunes_smoothing_for_non_default_orders(spark, small_blocks, order):
    texts = [generate_prose(60, seed % 3) for seed in range(60)]
    scored = collect_in_order(
        score_documents(documents(spark, texts), smoothing=Smoothing(order))
    )
    expected = expected_scores(texts, texts, Smoothing(order, strength=min(STRENGTHS)))
    assert [row.score for row in scored] == pytest.approx(
        [score for *_, score in expected], 1e-9
    )


def test_distributes_hot_context_evenly_across_shards(spark, small_blocks):
    blocks = BlockStore(
        documents(
            spark,
            [
                " ".join(f"of the w{doc_idx}_{word_idx}" for word_idx in range(50))
                for doc_idx in range(150)
            ],
        )
    )
    counts, _ = count_ngrams(
        blocks,
        lambda block: NGrams.of(block.texts, np.ones(len(block.rows), bool), 3),
        3,
    )
    assert (counts.tokens, counts.types) == (150 * 151, 7503)
    assert sorted(counts.followers[counts.totals == 7500]) == [1, 7500, 7500]
    grams = NGrams.of(
        Ragged.of_bytes(
            pa.array([" ".join(f"of the w{word_idx}" for word_idx in range(9000))])
        ),
        [True],
        3,
    )
    shard_sizes = np.bincount(
        _ShardedNGrams.of(grams, counts.hot_hashes, counts.shards, 0).shard
    )
    assert (
        len(shard_sizes) == counts.shards > 20
        and shard_sizes.max() < 1.2 * shard_sizes.mean()
    )
