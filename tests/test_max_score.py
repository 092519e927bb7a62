"""Pruned text search gives the hits of an exhaustive one, and shuffles few postings of common terms."""

import random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.types import StructType

from seekframe import Compare, Database, IndexSpec, QueryBatch, session
from seekframe.jobs.registry import all_jobs
from seekframe.operators import bm25, max_score, skew
from seekframe.operators.bm25 import text_search
from seekframe.operators.postings import ScannedText, WeightedPostings
from tests.expectations import check_result
from tests.support import values

DOCUMENT_COUNT = 6000
WORDS = [f"w{number}" for number in range(300)]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    """Skewed words, with ``the`` in every body, ``rare`` in thirty, ``unique`` in one, and a tenth of them copies."""
    dice = random.Random(1)
    weights = [1 / rank for rank in range(1, len(WORDS) + 1)]

    def row(number):
        words = (
            dice.choices(WORDS, weights, k=dice.randint(2, 40))
            if number % 10
            else ["w7", "w8"]
        )
        words += ["the"] + ["rare"] * (number % 200 == 1) + ["unique"] * (number == 3)
        return {
            "title": " ".join(words[:2]),
            "body": " ".join(words),
            "shelf": number % 7,
            "number": number,
        }

    database = Database(spark, str(tmp_path_factory.mktemp("database")))
    table = database.create_table(
        "t", StructType.fromDDL("title string, body string, shelf int, number int")
    )
    table.add(list(map(row, range(DOCUMENT_COUNT))))
    return table.create_index(IndexSpec.text("title", "body", with_positions=False))


@pytest.fixture
def shuffled(monkeypatch):
    """For each pass of a search, how many postings of ``the`` it hands to the shuffle."""
    counts, rank = [], bm25._best_documents

    def counting(postings, *others):
        counts.append(postings.where("term = 'the'").count())
        return rank(postings, *others)

    monkeypatch.setattr(bm25, "_best_documents", counting)
    return counts


def asking(spark, texts, **settings):
    rows = [
        (q, text, q % 13, q % 8, [None, 40, 5000][q % 3])
        for q, text in enumerate(texts)
    ]
    frame = spark.createDataFrame(
        rows, "q int, query_text string, k int, shelf int, below int"
    )
    return QueryBatch(frame.coalesce(1).cache(), ["q"], **settings)


def assert_pruned_matches_exhaustive(source, queries, rows=None):
    pruned, exhaustive = (
        sorted(values(text_search(source, queries, rows, prune=prune)))
        for prune in (True, False)
    )
    assert pruned == exhaustive and pruned


def test_no_weight_exceeds_the_ceiling_of_its_block(index):
    bounded = WeightedPostings(index.stored(), index.totals()).bounded
    postings = WeightedPostings(bounded, index.totals()).postings(keep=["_ceiling"])
    assert postings.selectExpr("max(weight / _ceiling)").first()[0] == pytest.approx(
        1, abs=1e-12
    )


@pytest.mark.parametrize("text, most", [("rare the", 30), ("unique w50 the", 300)])
def test_few_postings_of_a_common_term_are_shuffled(spark, index, shuffled, text, most):
    assert_pruned_matches_exhaustive(index, asking(spark, [text]))
    first_pass, second_pass, exhaustive = shuffled
    assert first_pass <= 10 and second_pass <= most and exhaustive == DOCUMENT_COUNT


def test_pruning_reads_the_index_once_and_counts_nothing_by_reading_it_again(
    spark, index, monkeypatch
):
    stored = set(index.stored().inputFiles())
    readers = []
    write = DataFrameWriter.parquet
    queries = asking(spark, ["rare the", "w50 w60"], within="shelf")
    rows = index.table_rows()

    def noting(writer, folder):
        readers.append(not stored.isdisjoint(writer._df.inputFiles()))
        write(writer, folder)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", noting)
        patch.setattr(
            skew,
            "fits_broadcast",
            lambda keys: pytest.fail("the keys were read to be counted"),
        )
        patch.setattr(
            type(rows),
            "count",
            lambda frame: pytest.fail("rows were read to be counted"),
        )
        hits = session.materialize(text_search(index, queries, rows, prune=True))
    assert sum(readers) == 1
    assert sorted(values(hits)) == sorted(
        values(text_search(index, queries, rows, prune=False))
    )


def test_pruning_an_index_with_null_empty_and_repeated_rows_changes_nothing(
    spark, database
):
    table = database.create_table(
        "t", StructType.fromDDL("row_id long, body string, shelf int")
    )
    rows = [
        (1, "a b", 0),
        (1, "a b", 0),
        (2, None, 0),
        (3, "", 1),
        (4, "b b c", None),
        (5, "c", 1),
    ]
    table.add(spark.createDataFrame(rows, table.schema))
    index = table.create_index(IndexSpec.text("body"))
    queries = asking(
        spark, ["a b", "c", None, ""], conditions=[Compare("shelf", "=", "shelf")]
    )
    assert_pruned_matches_exhaustive(index, queries, index.table_rows())
    assert text_search(
        index, asking(spark, ["unheard", None]), index.table_rows(), prune=True
    ).isEmpty()


def test_a_query_with_too_many_contenders_does_not_spoil_the_others(
    spark, index, shuffled, monkeypatch
):
    monkeypatch.setattr(max_score, "MAX_CONTENDERS", 100)
    assert_pruned_matches_exhaustive(index, asking(spark, ["rare the", "w7 w8 w0"]))
    assert shuffled[1] <= 100


@pytest.mark.parametrize("budget", [100, 10_000])
def test_contenders_that_are_too_many_to_broadcast_still_prune(
    spark, index, shuffled, monkeypatch, budget
):
    monkeypatch.setattr(session, "MAX_BROADCAST_ROWS", 20)
    monkeypatch.setattr(max_score, "MAX_CONTENDERS", budget)
    assert_pruned_matches_exhaustive(index, asking(spark, ["rare the", "w60 w61"]))
    assert shuffled[1] <= DOCUMENT_COUNT / 10


def make_team_search_inputs(spark, index, teams):
    """Half of the rows belong to team 0 and the rest to teams of twelve, and each query asks for common words."""
    rows = index.table_rows().selectExpr(
        "*", "nullif(if(number % 2 = 0, 0, number % 500), 9) AS team"
    )
    asked = [(q, "the w0", team, shelf) for q, (team, shelf) in enumerate(teams)]
    return (
        rows,
        spark.createDataFrame(asked, "q int, query_text string, team long, shelf int")
        .coalesce(1)
        .cache(),
    )


@pytest.mark.parametrize("filters", ["within", "conditions"])
def test_a_narrow_filter_does_not_open_the_lists_of_its_common_terms(
    spark, index, shuffled, filters
):
    rows, asked = make_team_search_inputs(
        spark, index, [(1, None), (3, 3), (77_777, 2), (None, 9)]
    )
    conditions = [Compare("shelf", "=", "shelf"), Compare("team", "=", "team")]
    settings = {"within": "team"} if filters == "within" else {"conditions": conditions}
    assert_pruned_matches_exhaustive(index, QueryBatch(asked, ["q"], **settings), rows)
    assert shuffled[1] == 24


def test_groups_beyond_the_budget_are_searched_by_their_terms(
    spark, index, monkeypatch
):
    monkeypatch.setattr(max_score, "MAX_CONTENDERS", 15)
    rows, asked = make_team_search_inputs(
        spark, index, [(0, None), (1, None), (3, None)]
    )
    assert_pruned_matches_exhaustive(
        index, QueryBatch(asked, ["q"], within="team"), rows
    )


@pytest.mark.parametrize("case", ["own limits", "filters", "no index"])
def test_random_queries_keep_their_hits_and_ties(spark, index, case):
    dice = random.Random(2)
    texts = [
        " ".join(
            dice.sample([*WORDS[:12], *WORDS[-9:], "the", "rare"], dice.randint(1, 4))
        )
        for _ in range(12)
    ]
    texts += [None, "", "unheard", "unique", "the", "w7 w8"]
    if case == "filters":
        queries = asking(
            spark,
            texts[:6],
            within="shelf",
            conditions=[Compare("number", "<", "below")],
        )
        assert_pruned_matches_exhaustive(
            index, queries, index.table_rows().where("number % 2 = 1")
        )
    else:
        source = (
            ScannedText(index.table_rows(), ["body"]) if case == "no index" else index
        )
        assert_pruned_matches_exhaustive(source, asking(spark, texts, limit="k"))


@pytest.mark.parametrize(
    "name, tables", [("fts_search", "sample"), ("fts_search_filtered", "awkward")]
)
def test_the_jobs_equal_their_sql_when_they_prune(
    spark, request, monkeypatch, name, tables
):
    monkeypatch.setattr(bm25, "PRUNE_ABOVE_DOCUMENTS", 0)
    monkeypatch.setattr(bm25, "PRUNE_BELOW_HITS_PER_DOCUMENT", float("inf"))
    data_dir = request.getfixturevalue(f"{tables}_dir")
    check_result(name, all_jobs()[name].run(spark, data_dir), data_dir)
