"""Tests that key prefilters have no false negatives, few false positives, and reduce shuffle in non-broadcast joins."""

import pytest
from pyspark.sql import functions as F

from seekframe import session
from seekframe.operators import lookup, sieve, skew
from seekframe.operators.sieve import KeyPrefilter, prefilter_by_keys
from tests.support import physical_plan, values

ROW_COUNT = 200_000


@pytest.fixture
def rows(spark):
    return spark.range(ROW_COUNT).selectExpr(
        "id AS row_id", "concat('name', id % 1000) AS name", "int(id / 1000) AS shelf"
    )


@pytest.mark.parametrize("columns", [["row_id"], ["name", "shelf"]])
@pytest.mark.parametrize(
    "keys_per_block, others", [(sieve.KEYS_PER_BLOCK, 0.001), (64, 0.18)]
)
def test_prefilter_has_no_false_negatives_and_few_false_positives(
    rows, monkeypatch, columns, keys_per_block, others
):
    monkeypatch.setattr(sieve, "MAX_BLOCKS", ROW_COUNT // 20 // keys_per_block)
    filtered_df = prefilter_by_keys(
        rows, rows.where("row_id % 20 = 0").select(*columns)
    )
    match_count, total_count = filtered_df.selectExpr(
        "count_if(row_id % 20 = 0)", "count(*)"
    ).first()
    assert (
        match_count == ROW_COUNT // 20
        and total_count - match_count < others * ROW_COUNT
    )
    assert filtered_df.columns == rows.columns and ") Exchange" not in physical_plan(
        filtered_df
    )


def test_largest_prefilter_fits_broadcast_limits(rows):
    assert session.can_broadcast(
        KeyPrefilter.of_bits(rows.select("row_id").limit(1), 10**12).entries,
        sieve.MAX_BLOCKS,
    )


@pytest.mark.parametrize(
    "held, wanted",
    [
        ("-9223372036854775808L", "-9223372036854775808L"),
        ("7L", "7S"),
        ("''", "''"),
        ("'07'", "7"),
        ("-0.0D", "0.0F"),
        ("'a' COLLATE UTF8_LCASE", "'A' COLLATE UTF8_LCASE"),
    ],
)
def test_prefilter_follows_join_key_equality_across_types(spark, held, wanted):
    df, keys_df = (
        spark.sql(f"SELECT explode(array({literal}, {literal}, NULL)) AS `a.b`")
        for literal in (held, wanted)
    )
    assert prefilter_by_keys(df, keys_df).where("`a.b` IS NOT NULL").count() == 2


def test_prefilter_drops_all_rows_without_keys_and_is_skipped_above_max_keys(
    rows, monkeypatch
):
    monkeypatch.setattr(sieve, "MAX_KEYS", 100)
    assert prefilter_by_keys(rows, rows.select("row_id").limit(0)).isEmpty()
    assert prefilter_by_keys(rows, rows.select("name")) is rows


@pytest.mark.parametrize(
    "make", [KeyPrefilter.exact, lambda keys_df: KeyPrefilter.of_bits(keys_df, 1000)]
)
def test_mark_flags_matches_without_dropping_or_duplicating_rows(spark, make):
    marked_df = make(spark.range(0, 9, 3)).mark(spark.range(9), "passes").orderBy("id")
    assert values(marked_df) == [(key, None if key % 3 else True) for key in range(9)]


def test_joins_above_broadcast_limit_prefilter_before_shuffle(rows, monkeypatch):
    shuffled_row_counts = []
    original_join = skew.salted_join

    def salted_join_spy(large_df, small_df, *args):
        shuffled_row_counts.append(max(large_df.count(), small_df.count()))
        return original_join(large_df, small_df, *args)

    monkeypatch.setattr(session, "MAX_BROADCAST_ROWS", 100)
    for module in (lookup, skew):
        monkeypatch.setattr(module, "salted_join", salted_join_spy)
    matching_df = rows.where(F.col("row_id") % 100 == 7)
    expected = sorted(values(matching_df))
    ids_df = matching_df.select("row_id")
    assert sorted(values(lookup.fetch(ids_df, rows, ["name", "shelf"]))) == expected
    assert sorted(values(skew.filter_by_keys(rows, ids_df, "left_semi"))) == expected
    assert len(shuffled_row_counts) == 2 and max(shuffled_row_counts) < 1.1 * len(
        expected
    )
