"""Test near-duplicate grouping against all-pairs comparison, and connected components against a naive reference."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from seekframe.llm import near_duplicates
from seekframe.llm.components import connected_components
from seekframe.llm.minhash import MinHash
from seekframe.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.corpora import ODD_TEXTS, documents, lower_words, generate_prose
from tests.support import as_multiset


def least_reachable(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def shingles(words):
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def expected_groups(texts_by_id, threshold_percent):
    shingle_sets = {
        doc_id: shingles(lower_words(text)) for doc_id, text in texts_by_id.items()
    }
    edges = [
        (left, right)
        for left, right in combinations(shingle_sets, 2)
        if (overlap := len(shingle_sets[left] & shingle_sets[right]))
        and 100 * overlap
        >= threshold_percent * len(shingle_sets[left] | shingle_sets[right])
    ]
    component_ids = least_reachable(shingle_sets, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), min_id, min_id == doc_id)
        for doc_id, min_id in component_ids.items()
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_groups_match_brute_force_near_similarity_threshold(
    spark, monkeypatch, tight_limits
):
    monkeypatch.setattr(near_duplicates, "TILE_NODES", 16)
    monkeypatch.setattr(near_duplicates, "POD_SHINGLES", 4000)
    monkeypatch.setattr(near_duplicates, "CROWD_NODES", 8)
    rng = random.Random(9)
    edit_chain = [generate_prose(100, 2)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(edit_chain[-1], 1, rng))
    variants = [
        apply_random_edits(generate_prose(120, 1), rng.randint(1, 4), rng)
        for _ in range(90)
    ]
    variants += [apply_random_edits(text, 1, rng) for text in variants[:50]]
    words = [f"w{i}" for i in range(104)]
    boundary_cases = [" ".join(words), " ".join(words[:89]), " ".join(words[16:])]
    shared_prefix_texts = [
        f"{generate_prose(60, 3)} {generate_prose(30, seed)}" for seed in range(10, 50)
    ]
    texts = [
        *ODD_TEXTS,
        *ODD_TEXTS,
        "two words",
        *edit_chain,
        *variants,
        *boundary_cases,
        *shared_prefix_texts,
        *[generate_prose(80, 4)] * 130,
    ]
    ids = rng.sample(range(-1000, 1000), len(texts))
    grouped = group_near_duplicates(
        documents(spark, texts, ids), MinHash(threshold_percent=85)
    )
    assert as_multiset(grouped.collect()) == as_multiset(
        expected_groups(dict(zip(ids, texts, strict=True)), 85)
    )


def templated_texts(count):
    """Return texts that are about 77% similar. Some share a slot value, and some have a variant that just meets the threshold."""
    template = [f"fixed{position}" for position in range(180)]
    suffixes = [
        [f"slot{i // 3}", *(f"own{i}_{position}" for position in range(25))]
        for i in range(count)
    ]
    texts = [template + words for words in suffixes]
    texts += [template[: 158 - i % 3] + words for i, words in enumerate(suffixes[::10])]
    return list(map(" ".join, texts))


def test_templated_texts_scale_linearly_without_missing_duplicates(spark, monkeypatch):
    pair_counts = []
    original_links = near_duplicates._links

    def links_spy(cells, *args):
        pair_count_expr = "count_if(side < 0) * count_if(side > 0) + count_if(side = 0) * (count_if(side = 0) - 1) / 2 AS pairs"
        pair_counts[-1] += (
            cells.groupBy("cell")
            .agg(F.expr(pair_count_expr))
            .agg(F.sum("pairs"))
            .first()[0]
            or 0
        )
        return original_links(cells, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    for count in (1600, 400):
        pair_counts.append(0)
        grouped = group_near_duplicates(
            documents(spark, templated_texts(count))
        ).collect()
    assert as_multiset(grouped) == as_multiset(
        expected_groups(dict(enumerate(templated_texts(400))), 80)
    )
    assert sum(not row.kept for row in grouped) == 40
    assert pair_counts[0] < 5 * pair_counts[1] and pair_counts[0] < 30 * 1600


def test_groups_very_long_near_duplicates(spark):
    rng = random.Random(5)
    text = generate_prose(150_000, 1)
    texts = [
        text,
        apply_random_edits(text, 1000, rng),
        apply_random_edits(text, 6000, rng),
    ]
    assert [
        row.component_id
        for row in sorted(group_near_duplicates(documents(spark, texts)).collect())
    ] == [0, 0, 2]


def test_deduplication_keeps_one_row_per_group(spark):
    first, second, third = (generate_prose(100, seed) for seed in range(3))
    rows = [
        (4, first),
        (4, first),
        (None, first),
        (9, f"{first} more"),
        (4, second),
        (None, third),
        (5, ""),
        (6, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = [(4, first), (4, second), (None, third), (5, ""), (6, None)]
    assert as_multiset(drop_near_duplicates(docs).collect()) == as_multiset(expected)


@pytest.mark.parametrize("percent, needed", [(80, 95), (85, 106), (100, 160)])
def test_min_signature_agreement_allows_margin_below_threshold(percent, needed):
    assert MinHash(threshold_percent=percent).min_agreement == needed


def test_connected_components_handles_paths_stars_and_degenerate_edges(spark):
    rng = random.Random(10)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:], strict=False),
        *((500, leaf) for leaf in range(100, 400)),
        (700, 701),
        (701, 700),
    ]
    edges_df = spark.createDataFrame(
        [*edges, (800, 800), (900, None)], "a long, b long"
    )
    component_ids = least_reachable({node for edge in edges for node in edge}, edges)
    assert sorted(connected_components(edges_df).collect()) == sorted(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )
