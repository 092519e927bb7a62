"""Test text statistics and boosted trees against brute force, and held-out accuracy on synthetic text."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from seekframe.llm.boosted_trees import BoostingParams, fit_forest
from seekframe.llm.quality_classifier import (
    FEATURES,
    sample_labelled_features,
    score_quality,
    train_quality,
    sample_by_min_hash,
)
from seekframe.llm.queries import quality_score_report
from seekframe.llm.ragged import Ragged
from seekframe.llm.text_statistics import compute_text_statistics
from tests.llm.corpora import (
    ODD_TEXTS,
    documents,
    collect_in_order,
    lower_words,
    generate_prose,
)
from tests.support import physical_plan

CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", "### "),
    lambda text: text[:30] * 20,
    lambda text: text[:9],
]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def plain_statistics(text):
    data = (text or "").encode()
    words = [word.encode() for word in lower_words(text)]
    lines = [line for line in data.split(b"\n") if line]

    def count_repeated_ngrams(n):
        ngram_counts = Counter(
            tuple(words[i : i + n]) for i in range(len(words) - n + 1)
        )
        return sum(count for count in ngram_counts.values() if count > 1)

    word_totals = {
        "mean_word_bytes": sum(map(len, words)),
        "short_word_share": sum(len(word) <= 3 for word in words),
        "letterless_word_share": sum(
            not re.search(rb"[a-z\x80-\xFF]", word) for word in words
        ),
        "distinct_word_share": len(set(words)),
        "commonest_word_share": max(Counter(words).values(), default=0),
        **{f"repeated_{n}gram_share": count_repeated_ngrams(n) for n in (2, 3, 4)},
    }
    return {
        "bytes": len(data),
        "byte_entropy": -sum(
            count / len(data) * math.log2(count / len(data))
            for count in Counter(data).values()
        ),
        "upper_case_share": len(re.findall(rb"[A-Z]", data)) / max(len(data), 1),
        "words": len(words),
        "longest_word_bytes": max(map(len, words), default=0),
        **{name: count / max(len(words), 1) for name, count in word_totals.items()},
        "longest_line_bytes": max(map(len, lines), default=0),
        "repeated_line_share": (len(lines) - len(set(lines))) / max(len(lines), 1),
    }


def test_text_statistics_match_brute_force():
    rng = random.Random(1)
    texts = [
        *ODD_TEXTS,
        *("".join(rng.choices("aAé1  \n", k=size)) for size in range(90)),
        generate_prose(50_000, 1),
    ]
    stats = compute_text_statistics(Ragged.of_bytes(pa.array(texts)))
    assert tuple(stats) == FEATURES
    for i, expected in enumerate(map(plain_statistics, texts)):
        assert {name: stats[name][i] for name in expected} == pytest.approx(expected)


def fit_reference_tree(features, gradients, hessians, depth, params):
    """Fit a tree by exhaustive split search and return a function mapping a row to its leaf value."""

    def node_score(mask):
        return gradients[mask].sum() ** 2 / (hessians[mask].sum() + params.l2) / 2

    splits = [
        (
            node_score(left) + node_score(~left) - node_score(slice(None)),
            feature,
            threshold,
        )
        for feature, values in enumerate(map(np.unique, features.T.astype(float)))
        for threshold in (values[1:] + values[:-1]) / 2
        if min(
            hessians[left := features[:, feature] <= threshold].sum(),
            hessians[~left].sum(),
        )
        >= params.min_curvature
    ]
    gain, feature, threshold = max(splits, default=(-1, 0, 0))
    if not depth or gain < params.min_gain:
        return (
            lambda row: -params.learning_rate
            * gradients.sum()
            / (hessians.sum() + params.l2)
        )
    masks = features[:, feature] <= threshold, features[:, feature] > threshold
    left_tree, right_tree = (
        fit_reference_tree(
            features[mask], gradients[mask], hessians[mask], depth - 1, params
        )
        for mask in masks
    )
    return lambda row: right_tree(row) if row[feature] > threshold else left_tree(row)


def test_forest_matches_exhaustive_split_search():
    rng = np.random.default_rng(2)
    params = BoostingParams(trees=6, depth=3, min_curvature=3)
    features, test_features = rng.integers(12, size=(2, 250, 4)).astype(np.float32)
    targets = (features[:, 0] * features[:, 1] + rng.normal(0, 15, 250) > 30).astype(
        float
    )
    bias = math.log((targets.sum() + 1) / (251 - targets.sum()))
    trees = []

    def predict_proba(rows):
        return np.array(
            [
                1 / (1 + math.exp(-bias - sum(tree(row) for tree in trees)))
                for row in rows
            ]
        )

    for _ in range(params.trees):
        probs = predict_proba(features)
        trees.append(
            fit_reference_tree(
                features, probs - targets, probs * (1 - probs), params.depth, params
            )
        )
    assert fit_forest(features, targets, params).predict(
        test_features
    ) == pytest.approx(predict_proba(test_features))


def test_binned_splits_learn_narrow_range_despite_label_noise():
    rng = np.random.default_rng(3)
    features = rng.lognormal(size=(24_000, 3)).astype(np.float32)
    true_labels = (abs(features[:, 0] - 1) < 0.3) & (features[:, 1] > 0.5)
    noisy_labels = (true_labels != (rng.random(len(true_labels)) < 0.1)).astype(float)
    forest = fit_forest(features[4000:], noisy_labels[4000:])
    assert np.mean((forest.predict(features[:4000]) > 0.5) == true_labels[:4000]) > 0.98


def test_contributions_sum_to_log_odds_and_identify_deciding_feature():
    features = np.random.default_rng(4).random((3000, 4)).astype(np.float32)
    violations = features[:, :2] > 0.8
    forest = fit_forest(features, (~violations.any(axis=1)).astype(float))
    contributions = forest.contributions(features)
    probs = forest.predict(features)
    base_value = forest.bias + forest.value[forest.roots].sum()
    assert base_value + contributions.sum(axis=1) == pytest.approx(
        np.log(probs / (1 - probs))
    )
    has_one_violation = violations.sum(axis=1) == 1
    assert (
        np.mean(
            contributions[has_one_violation].argmin(axis=1)
            == violations[has_one_violation].argmax(axis=1)
        )
        > 0.99
    )


def synthetic_corpus(seeds):
    texts = [generate_prose(40 + seed % 300, seed) for seed in seeds]
    return [
        text if seed % 3 else CORRUPTIONS[seed % 4](text)
        for seed, text in zip(seeds, texts, strict=True)
    ]


def test_classifies_unseen_texts_of_any_length_without_shuffle(spark):
    labels_df = labels(spark, [(seed, int(seed % 3 > 0)) for seed in range(400)])
    forest = train_quality(documents(spark, synthetic_corpus(range(400))), labels_df)
    texts = [*synthetic_corpus(range(999, 1100)), generate_prose(200_000, 1), None, ""]
    rows = collect_in_order(score_quality(documents(spark, texts), forest).drop("text"))
    *unseen_scores, long_score, null_score, empty_score = (row.score for row in rows)
    assert (
        np.mean(
            [
                (score >= 0.3) == (seed % 3 > 0)
                for seed, score in enumerate(unseen_scores, 999)
            ]
        )
        >= 0.97
    )
    assert long_score >= 0.3 > null_score == empty_score
    uppercase_weak_points = [
        row.weak_points[0] for seed, row in enumerate(rows[:-3], 999) if seed % 12 == 0
    ]
    assert set(uppercase_weak_points) <= {"upper_case_share", "lower_case_share"}
    assert (
        np.mean(
            [not row.weak_points for seed, row in enumerate(rows[:-3], 999) if seed % 3]
        )
        > 0.9
    )
    assert "Exchange" not in physical_plan(
        score_quality(spark.range(3).selectExpr("string(id) AS text"), forest)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (None, 1), (77, 1)], [(0, 0), (0, 1)]]
)
def test_scores_are_one_half_without_informative_labels(spark, rows):
    docs = documents(spark, ["some text", None])
    assert [
        row.score
        for row in score_quality(
            docs, train_quality(docs, labels(spark, rows))
        ).collect()
    ] == [0.5, 0.5]


def test_training_sample_respects_size_limit(spark):
    docs = documents(spark, ["short"] * 20 + ["much longer"] * 20, ids=[*range(20)] * 2)
    sample = sample_labelled_features(
        docs, labels(spark, [(doc_id, 1) for doc_id in range(500)]), 7
    ).collect()
    assert [row.features[FEATURES.index("words")] for row in sample] == [2] * 7


@pytest.mark.parametrize(
    "rows, count", [(50_000, 500), (50_000, 1), (700, 500), (10, 0), (0, 5)]
)
def test_min_hash_sample_is_bounded_and_contains_lowest_hashes(spark, rows, count):
    ids_df = spark.range(rows).selectExpr("id AS doc_id", "xxhash64(id) AS hashed")
    candidates = sample_by_min_hash(ids_df, count).orderBy("hashed").collect()
    assert (
        candidates[:count] == ids_df.orderBy("hashed").take(count)
        and len(candidates) <= 3 * count + 10
    )


def test_report_is_accurate_on_held_out_set_without_label_leakage(
    spark, sample_dir, tmp_path
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    rows = sorted(quality_score_report(spark, sample_dir).collect())
    labels_path = f"{sample_dir}/labels.parquet"
    assert all(
        (row.held_out, row.predicted) == (is_held_out(row.doc_id), row.score >= 0.3)
        for row in rows
    )
    quality = {
        label["doc_id"]: label["quality"]
        for label in pq.read_table(labels_path).to_pylist()
    }
    is_correct = [
        row.predicted == quality[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in quality
    ]
    assert np.mean(is_correct) >= 0.95

    flipped_labels = [label ^ is_held_out(doc_id) for doc_id, label in quality.items()]
    pq.write_table(
        pa.table({"doc_id": list(quality), "quality": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert sorted(quality_score_report(spark, str(tmp_path)).collect()) == rows
