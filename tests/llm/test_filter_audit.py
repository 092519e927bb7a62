"""Test the filter audit against applying the filters sequentially in every order. All texts are synthetic."""

import random
from itertools import permutations

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seekframe.llm.filter_audit import (
    MAX_FILTERS,
    audit_filters,
    compute_filter_signals,
    count_survivors_by_subset,
)
from seekframe.llm.queries import filter_order_report
from seekframe.llm.queries_sql import FILTER_ORDER_REPORT
from tests.llm.corpora import (
    ODD_TEXTS,
    documents,
    collect_in_order,
    generate_prose,
    write_table,
)
from tests.support import as_multiset


@given(st.dictionaries(st.integers(0, 31), st.integers(0, 10**15), min_size=1))
def test_counts_passing_rows_for_every_filter_subset(mask_counts):
    subset_totals = count_survivors_by_subset(
        np.array(list(mask_counts)),
        np.array([[count, 1] for count in mask_counts.values()]),
        5,
    )
    passing_counts = [
        [count for mask, count in mask_counts.items() if not mask & subset]
        for subset in range(32)
    ]
    assert subset_totals.tolist() == [
        [sum(counts), len(counts)] for counts in passing_counts
    ]


def test_audit_matches_sequential_filtering_in_every_order(spark):
    divisors = {"even": 2, "third": 3, "fourth": 4}
    numbers = range(1, 100)
    fail_conditions = {
        name: F.col("id") % divisor == 0 for name, divisor in divisors.items()
    }
    audit = audit_filters(
        spark.range(1, 100),
        fail_conditions,
        F.lit(None),
        {"small_lost": F.col("id") < 10},
    ).collect()
    expected = []
    for order in permutations(divisors):
        remaining = set(numbers)
        for step, name in enumerate(order, 1):
            failing = {number for number in numbers if number % divisors[name] == 0}
            exclusive_failures = [
                number
                for number in failing
                if sum(number % divisor == 0 for divisor in divisors.values()) == 1
            ]
            removed = remaining & failing
            remaining = remaining - failing
            groups = (
                remaining,
                removed,
                failing - removed,
                exclusive_failures,
                removed & set(range(10)),
            )
            expected.append(("", ",".join(order), step, *map(len, groups)))
    assert sorted(row[:-1] for row in audit) == sorted(expected)
    assert sum(
        row.shapley for row in audit if row.filter_order == "even,third,fourth"
    ) == 6 * (99 - len(remaining))


@pytest.mark.parametrize("count", [0, MAX_FILTERS + 1])
def test_rejects_invalid_filter_count(spark, count):
    with pytest.raises(ValueError, match="filters"):
        audit_filters(
            spark.range(1), {str(i): F.lit(True) for i in range(count)}, F.col("id")
        )


def test_duplicate_flag_requires_smaller_id_and_tolerates_column_conflicts(spark):
    docs = documents(
        spark, ["a", "a", "a", "a", "A", None, ""], ids=[3, 3, 4, None, 5, 6, 7]
    )
    signals = compute_filter_signals(
        docs.withColumns(
            dict.fromkeys(["is_copy", "n_words", "last", "a.b"], F.lit("mine"))
        )
    )
    rows = collect_in_order(signals)
    assert [row.is_copy for row in rows] == [
        False,
        False,
        True,
        False,
        False,
        False,
        True,
    ]
    assert [(row.n_words, row["last"], row["a.b"]) for row in rows[4:6]] == [
        (1, "mine", "mine"),
        (0, "mine", "mine"),
    ]
    conflicting_df = signals.withColumns(
        dict.fromkeys(["part", "mask", "tallies"], F.lit(1))
    )
    fail_conditions = {"E": F.col("is_copy"), "N": F.lit(None).cast("boolean")}
    assert {
        row.kept
        for row in audit_filters(conflicting_df, fail_conditions, F.col("mask"))
        .where("step = 2")
        .collect()
    } == {5}


def assert_matches_sql(spark, data_dir, rows):
    with duckdb.connect() as db:
        for name in ("documents", "labels"):
            db.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        expected = db.execute(FILTER_ORDER_REPORT)
        report = filter_order_report(spark, str(data_dir))
        assert report.columns == [column[0] for column in expected.description]
        actual = report.collect()
        assert (
            as_multiset(actual) == as_multiset(expected.fetchall())
            and len(actual) == rows
        )


def test_report_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(spark, sample_dir, 4 * 600)


@pytest.mark.parametrize("size, parts", [(400, 3), (0, 0)])
def test_report_matches_reference_sql_on_edge_case_skewed_and_empty_tables(
    spark, tmp_path, tight_limits, size, parts
):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(200)]
    boundary_cases = [
        words,
        words[1:],
        words[:100] * 2,
        words[:99] * 2 + words[:2],
        ["ABC" + "é" * 97],
        ["ABC" + "é" * 96],
    ]
    texts = [
        *ODD_TEXTS,
        *map(" ".join, boundary_cases),
        generate_prose(30_000, 1),
        *[generate_prose(250, 2)] * 15,
    ]
    ids = [None, *[7] * 30, *range(200)]
    docs = [
        (rng.choice(ids), rng.choice(texts), rng.choice(["en", "EN", "", None]))
        for _ in range(size)
    ]
    labels = [
        (rng.choice(ids), rng.choice([0, 1, None]), rng.choice([0, 1, None]))
        for _ in range(size // 2)
    ]
    write_table(tmp_path, "documents", docs, "doc_id long, text string, lang string")
    write_table(tmp_path, "labels", labels, "doc_id long, quality int, toxic int")
    assert_matches_sql(spark, tmp_path, parts * 600)
