"""Joining a DataFrame of filters matches one scan per filter, at the cost of each filter's most selective condition."""

import random
from collections import Counter

import pytest
from pyspark.sql.types import StructType

from seekframe import Database, IndexSpec
from tests.support import lower_size_limits, values

COLUMNS = "number int, colour string, owner string, tags array<string>, weight int"
FILTERS = "key int, colour string, owner string, above int, up_to int, tags array<string>, step int"
PREDICATE = """colour = wanted.colour AND wanted.owner = owner AND wanted.above < number AND number <= wanted.up_to
    AND arrays_overlap(tags, wanted.tags)"""


def make_rows(numbers):
    return [
        {
            "number": None if n % 31 == 0 else n // 2,
            "colour": ["red", "red", "blue", "Red", None][n % 5],
            "owner": f"o{n % 40}",
            "tags": [["a", "b", "a"], ["b", None], [], None, [f"t{n}", "a"], ["c"]][
                n % 6
            ],
            "weight": n,
        }
        for n in numbers
    ]


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """Create a table whose indexes are stale after an append and a delete."""
    indexed_table = Database(
        spark, str(tmp_path_factory.mktemp("filters"))
    ).create_table("rows", StructType.fromDDL(COLUMNS))
    indexed_table.add(make_rows(range(400)))
    index_types = {
        "number": "BTree",
        "colour": "Bitmap",
        "owner": "BTree",
        "tags": "LabelList",
    }
    indexed_table.indexes.ensure(
        *(IndexSpec.scalar(*spec_args) for spec_args in index_types.items())
    )
    indexed_table.add(make_rows(range(390, 420)))
    indexed_table.delete("weight % 17 = 0")
    return indexed_table


def passes(row, colour, owner, above, up_to, tags, step):
    return (
        colour in (None, row.colour)
        and owner in (None, row.owner)
        and (above is None or (row.number is not None and row.number > above))
        and (up_to is None or (row.number is not None and row.number <= up_to))
        and (tags is None or bool(set(tags) & set(row.tags or ()) - {None}))
        and (step is None or row.weight % step == 0)
    )


@pytest.mark.parametrize("is_huge", [False, True])
def test_rows_and_counts_match_brute_force(spark, table, monkeypatch, is_huge):
    if is_huge:
        lower_size_limits(monkeypatch)
    choices = [
        [None, "red", "Red", "green"],
        [None, None, "o3", "o10"],
        [None, None, 20, 195],
        [None, None, 21, 150, 205],
        [None, None, None, [], [None], ["a", "b", "a"], ["t4", None, "c"]],
        [None, 3],
    ]
    rng = random.Random(1)
    filters = dict(enumerate(tuple(map(rng.choice, choices)) for _ in range(300)))
    filters = {
        key: params for key, params in filters.items() if params[:5] != (None,) * 5
    }
    filters_df = spark.createDataFrame(
        [(key, *params) for key, params in filters.items()], FILTERS
    )
    joined = table.join_filters(
        filters_df, ["key"], f"{PREDICATE} AND weight % wanted.step = 0"
    )
    table_rows = table.read().collect()
    expected = [
        (key, row.row_id, row.owner)
        for row in table_rows
        for key in filters
        if passes(row, *filters[key])
    ]
    assert sorted(values(joined.rows(["owner"]))) == sorted(expected)
    counts = Counter(key for key, *_ in expected)
    assert sorted(values(joined.counts())) == [(key, counts[key]) for key in filters]


def test_candidates_come_from_most_selective_condition_and_counts_are_index_only(
    spark, table
):
    filters = [
        (0, "red", "o5", 0, None, ["a", "b"], None),
        (1, "red", None, 0, None, ["t10"], None),
        (2, "red", None, 60, 62, ["a", "b"], None),
        (3, "red", "nobody", None, None, None, None),
    ]
    filters += [(key, *filters[0][1:]) for key in range(4, 99)]
    joined = table.join_filters(
        spark.createDataFrame(filters, FILTERS), ["key"], PREDICATE
    )
    candidate_counts = Counter(
        values(joined.candidates, "wanted.owner", "wanted.above")
    )
    assert candidate_counts == {("o5", 0): 10, (None, 0): 1, (None, 60): 5}
    assert not set(joined.counts().inputFiles()) & set(table.read().inputFiles())


def test_rejects_filter_without_usable_index(spark, table):
    filters_df = spark.createDataFrame([(7, None, None, None, None, None, 2)], FILTERS)
    with pytest.raises(ValueError, match="'key': 7"):
        table.join_filters(filters_df, ["key"], f"{PREDICATE} AND weight = wanted.step")


@pytest.mark.parametrize(
    "predicate", ["number >= wanted.above", "weight = wanted.step"]
)
def test_empty_filter_dataframe_returns_no_rows(spark, table, predicate):
    joined = table.join_filters(spark.createDataFrame([], FILTERS), ["key"], predicate)
    assert values(joined.rows(["owner"])) == values(joined.counts()) == []
