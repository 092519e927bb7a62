"""Test held-out toxicity accuracy on a synthetic corpus that uses two invented words as insults."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from seekframe.llm.ragged import Ragged
from seekframe.llm.toxicity import (
    LOGIT_OFFSET,
    ToxicityModel,
    TrainingConfig,
    _SentenceBags,
    _collect_labelled_sample,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpora import (
    ODD_TEXTS,
    documents,
    collect_in_order,
    lower_words,
    generate_prose,
)

INSULTS = ["You are a Zorblat!", "What a grumbix you are."]
HARMLESS = ["You are a friend!", "What a help you are."]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(11)
    true_labels = [rng.random() < 0.15 for _ in range(900)]
    texts = [
        f"{generate_prose(rng.randint(20, 300), seed)}.\n{rng.choice(INSULTS if is_toxic else HARMLESS)} {generate_prose(40, -seed)}"
        for seed, is_toxic in enumerate(true_labels)
    ]
    noisy_labels = [
        (doc_id, int(is_toxic != (rng.random() < 0.03)))
        for doc_id, is_toxic in enumerate(true_labels)
    ]
    return train_toxicity(documents(spark, texts), labels(spark, noisy_labels))


def test_detects_and_locates_insults_in_unseen_texts_of_any_length(spark, model):
    clean_texts = [
        f"{generate_prose(num_words, 1000 + num_words)}. {HARMLESS[0]}"
        for num_words in (0, 10, 100, 1000, 50_000)
    ]
    toxic_texts = [
        f"{text} {insult} Bye." for text in clean_texts for insult in INSULTS
    ]
    rows = collect_in_order(
        score_toxicity(
            documents(spark, [*toxic_texts, *clean_texts, *ODD_TEXTS]), model
        )
    )
    assert [row.score >= 0.7 for row in rows] == [
        row.text in toxic_texts for row in rows
    ]
    flagged_sentences = [
        row.text.encode()[span.start : span.end].decode()
        for row in rows
        for span in row.offending
    ]
    assert flagged_sentences == INSULTS * len(clean_texts)


def test_document_score_is_noisy_or_of_sentence_scores(spark):
    even_odds_model = ToxicityModel(
        {b"bad": math.log(math.exp(LOGIT_OFFSET) + 2)}, leak=0.0
    )
    rows = collect_in_order(
        score_toxicity(
            documents(spark, ["Bad bad. Fine! BAD?\n\n", "fine", None]), even_odds_model
        )
    )
    assert [row.score for row in rows] == pytest.approx([1 - 0.5**3, 0.5, 0.5])
    assert [row.n_sentences for row in rows] == [3, 1, 0]


@pytest.mark.parametrize(
    "rows, score",
    [([], 1 / 2), ([(0, 0), (0, 0), (1, None), (None, 1), (77, 1)], 1 / 3)],
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, rows, score):
    docs = documents(spark, ["some text", None])
    assert [
        row.score
        for row in score_toxicity(
            docs, train_toxicity(docs, labels(spark, rows))
        ).collect()
    ] == (pytest.approx([score, score]))


def test_training_handles_empty_and_null_texts(spark):
    assert (
        train_toxicity(
            documents(spark, ["", None]), labels(spark, [(0, 0), (1, 1)])
        ).weights
        == {}
    )


@pytest.mark.parametrize(
    "bounds, size", [({"max_documents": 7}, 7), ({"max_bytes": 55}, 5)]
)
def test_training_sample_respects_size_limits(spark, bounds, size):
    docs = documents(spark, ["ten bytes."] * 40, ids=[*range(20)] * 2)
    assert (
        len(
            _collect_labelled_sample(
                docs,
                labels(spark, [(doc_id, 1) for doc_id in range(50)]),
                TrainingConfig(**bounds),
            )
        )
        == size
    )


def reference_score(text, weights, leak):
    """Compute the noisy-OR over sentences, each normalized against a baseline sentence with no weighted words."""

    def non_toxic_prob(logit):
        return 1 / (1 + math.exp(logit))

    sentences = (
        set(lower_words(sentence, r"[0-9a-z\x80-\U0010FFFF]+"))
        for sentence in re.split(r"[.!?\n]", text or "")
    )
    weight_sums = (
        sum(weights.get(word.encode(), 0) for word in words) for words in sentences
    )
    return 1 - non_toxic_prob(leak) * math.prod(
        non_toxic_prob(total - LOGIT_OFFSET) / non_toxic_prob(-LOGIT_OFFSET)
        for total in weight_sums
    )


def test_scores_and_gradient_match_brute_force(spark):
    weights = {b"an": 0.7, "ké".encode(): 2.5, b"one": 5.0}
    texts = [*ODD_TEXTS, *(generate_prose(30, seed) for seed in range(40))]
    rows = collect_in_order(
        score_toxicity(documents(spark, texts), ToxicityModel(weights, -3.0))
    )
    assert [row.score for row in rows] == pytest.approx(
        [reference_score(text, weights, -3.0) for text in texts]
    )

    def loss(values):
        scores = np.array(
            [
                reference_score(
                    text, dict(zip(weights, values, strict=False)), values[-1]
                )
                for text in texts
            ]
        )
        return -np.log(np.where(is_toxic, scores, 1 - scores)).sum()

    is_toxic = np.arange(len(texts)) % 3 == 0
    parameters = np.array([*weights.values(), -3.0])
    bags = _SentenceBags.of(
        Ragged.of_bytes(pa.array(texts)),
        is_toxic,
        pa.array(list(weights), pa.large_binary()),
    )
    numerical_gradient = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-5
        for step in 1e-5 * np.eye(len(parameters))
    ]
    assert bags.gradient(parameters) == pytest.approx(numerical_gradient, rel=1e-5)
