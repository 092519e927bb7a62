"""Fetching and rescoring outside candidates against brute force, with hot, repeated and dangling ones."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.types import StructType

from seekframe import QueryBatch, VectorSpace, vector_field
from seekframe.errors import SchemaError
from seekframe.operators.refine import rescore
from tests.support import as_multiset, clustered_vectors, values, vector_rows

SPACE = VectorSpace("v", 16)


@pytest.mark.parametrize("limits", ["usual", "tight"])
def test_rescored_candidates_equal_brute_force(spark, request, limits):
    if limits == "tight":
        request.getfixturevalue("tight_limits")
    vectors = clustered_vectors(400)
    dice = random.Random(1)
    vectors[1:20], vectors[33, 0] = vectors[0], math.nan
    wishes = {q: q % 4 + 1 for q in range(25, 45)}
    pairs = [
        (
            dice.choice([30, dice.randrange(25, 50)]),
            dice.choice([5, dice.randrange(450)]),
        )
        for _ in range(1500)
    ]
    pairs += [(None, 1), (30, None), (30, 33), *((26, copy) for copy in range(20))]

    expected = []
    for q, limit in wishes.items():
        listed = {
            row for asker, row in pairs if asker == q and row in range(len(vectors))
        }
        measured = [
            (float(np.square(vectors[row].astype(float) - vectors[q]).sum()), row)
            for row in listed
        ]
        best = sorted(pair for pair in measured if not math.isnan(pair[0]))[:limit]
        expected += [
            (q, row, round(distance, 6), rank)
            for rank, (distance, row) in enumerate(best, 1)
        ]

    rows = vector_rows(spark, vectors)
    candidates = spark.createDataFrame(pairs, "q long, row_id long")
    asked = rows.where("row_id BETWEEN 25 AND 44").selectExpr(
        "row_id AS q", "v AS query_vector", "row_id % 4 + 1 AS k"
    )
    hits = rescore(
        candidates,
        rows,
        QueryBatch(asked, ["q"], limit="k"),
        VectorSpace("v", 16, decimals=6),
    )
    assert as_multiset(values(hits)) == as_multiset(expected)


def test_filters_are_refused(spark):
    rows = spark.range(1).selectExpr("id AS row_id", "id AS q")
    with pytest.raises(ValueError, match="filters"):
        rescore(rows, rows, QueryBatch(rows, ["q"], within="q"), SPACE)


def test_a_table_answers_with_its_rows_as_they_are_now(spark, database):
    table = database.create_table(
        "notes", StructType.fromDDL("id string").add(vector_field("v", 1))
    )
    table.add(
        [
            {"row_id": number, "id": name, "v": [float(number)]}
            for number, name in enumerate("abc")
        ]
    )
    table.delete("id = 'a'")
    table.update_sql({"v": "array(5F)"}, "id = 'b'")
    hits = spark.sql(
        "SELECT 1 AS q, explode(array(0L, 1, 2, 2, 9, NULL)) AS row_id, 'stale' AS id"
    )
    assert sorted(values(table.fetch(hits, ["id", "row_id"]), "row_id", "id")) == [
        (1, "b"),
        (2, "c"),
        (2, "c"),
    ]
    queries = QueryBatch(spark.sql("SELECT 1 AS q, array(0F) AS query_vector"), ["q"])
    assert sorted(values(table.rescore(hits, queries, VectorSpace("v", 1)))) == [
        (1, 1, 25.0, 2),
        (1, 2, 4.0, 1),
    ]
    with pytest.raises(SchemaError):
        table.fetch(hits, ["title"])
