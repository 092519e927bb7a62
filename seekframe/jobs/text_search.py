"""Jobs that build, refresh and search full-text indexes."""

from __future__ import annotations

from functools import partial
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from seekframe.functions.text import Tokenizer
from seekframe.indexes.catalog import IndexSpec
from seekframe.jobs.datasets import PASSAGES_SCHEMA, REQUEST_FILTERS
from seekframe.jobs.workspace import Workspace
from seekframe.jobs.writes import make_merge_sink
from seekframe.operators.bm25 import phrase_search, text_search
from seekframe.operators.changes import deletions
from seekframe.operators.edit_log import requested_for_deletion
from seekframe.operators.lookup import with_columns
from seekframe.operators.postings import (
    ScannedText,
    term_statistics,
    unpack,
    compute_vocabularies,
)
from seekframe.operators.queries import QueryBatch
from seekframe.operators.skew import salted_join

HIT_COLUMNS = ["request_id", "rank", "row_id", "_score"]


def fts_tokenizer_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title vocabulary produced by each tokenizer, for comparison."""
    return compute_vocabularies(
        Workspace(spark, data_dir).read("passages"), "title", get_args(Tokenizer)
    )


def fts_index_build(
    spark: SparkSession,
    data_dir: str,
    database_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Build a positional index on ``body`` and return its postings with each term's document frequency."""
    index = (
        Workspace(spark, data_dir, database_dir)
        .stored_passages()
        .create_index(IndexSpec.text("body"), replace)
    )
    doc_frequencies = term_statistics(index.stored()).select("term", "df")
    blocks = salted_join(
        index.stored().drop("df"), doc_frequencies, ["term"], ["row_id"]
    )
    postings = unpack(blocks, with_positions=True, keep=["df"])
    return postings.select("term", "row_id", "tf", "positions", "doc_length", "df")


def fts_index_refresh(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Index ``body``, upsert the change feed, and incrementally refresh the index from the changed rows."""
    workspace = Workspace(spark, data_dir, database_dir)
    table = workspace.stored_passages()
    table.indexes.ensure(IndexSpec.text("body"))
    workspace.deliver("passage_changes", make_merge_sink(workspace, table))
    table.indexes.refresh()
    return term_statistics(table.indexes["body_idx"].stored()).select(
        "term", "df", "total_tf"
    )


def _search_index(workspace: Workspace, spec: IndexSpec) -> DataFrame:
    (index,) = workspace.stored_passages().indexes.ensure(spec)
    return text_search(index, workspace.requests()).select(*HIT_COLUMNS)


def fts_search(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Return the top 10 BM25 hits for each saved search, using a stored index on ``body``."""
    return _search_index(
        Workspace(spark, data_dir, database_dir),
        IndexSpec.text("body", with_positions=False),
    )


def fts_search_whitespace(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Run a BM25 search that is sensitive to case and punctuation, as needed for codes and names."""
    spec = IndexSpec.text("body", tokenizer="whitespace", with_positions=False)
    return _search_index(Workspace(spark, data_dir, database_dir), spec)


def fts_search_raw(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Look up passages by exact title, using an index that stores each title as a single token."""
    spec = IndexSpec.text("title", tokenizer="raw", with_positions=False)
    return _search_index(Workspace(spark, data_dir, database_dir), spec)


def fts_multi_column(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Run a BM25 search over a single index on ``title`` and ``body``, summing the two scores."""
    spec = IndexSpec.text("title", "body", with_positions=False)
    return _search_index(Workspace(spark, data_dir, database_dir), spec)


def fts_phrase_search(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Return the top 10 phrase matches in ``body`` for each saved search, with occurrence counts."""
    workspace = Workspace(spark, data_dir, database_dir)
    (index,) = workspace.stored_passages().indexes.ensure(IndexSpec.text("body"))
    return phrase_search(index, workspace.requests()).select(
        *HIT_COLUMNS, "occurrences"
    )


def fts_phrase_filtered(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Run a phrase search with per-request filters and limits against a single stored index."""
    workspace = Workspace(spark, data_dir, database_dir)
    (index,) = workspace.stored_passages().indexes.ensure(IndexSpec.text("body"))
    requests = workspace.requests(limit="top_k", conditions=REQUEST_FILTERS)
    return phrase_search(index, requests, index.table_rows()).select(
        *HIT_COLUMNS, "occurrences"
    )


def fts_search_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a BM25 search with per-request filters and limits, including each hit's id and title."""
    workspace = Workspace(spark, data_dir)
    passages = workspace.read("passages")
    requests = workspace.requests(limit="top_k", conditions=REQUEST_FILTERS)
    hits = text_search(
        ScannedText(passages, ["body"]), requests, passages, carry=["id", "title"]
    )
    return hits.select("request_id", "rank", "row_id", "id", "title", "_score")


def fts_postfilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the unfiltered top 10 BM25 hits for each saved search, then apply its filters."""
    workspace = Workspace(spark, data_dir)
    passages = workspace.read("passages")
    requests = workspace.requests()
    hits = text_search(ScannedText(passages, ["body"]), requests)
    enriched_hits = with_columns(hits, passages, ["tenant", "status", "updated_at"])
    return requests.post_filter(enriched_hits, REQUEST_FILTERS).select(*HIT_COLUMNS)


def fts_search_unindexed_rows(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Run a BM25 search that also covers the latest load, which was appended after the index was built."""
    workspace = Workspace(spark, data_dir, database_dir)
    table = workspace.indexed_before_latest_load(
        ["row_id", "body"], IndexSpec.text("body", with_positions=False)
    )
    index = table.indexes["body_idx"]
    coverage = table.read_with_outcome(index.record.version).selectExpr(
        "row_id", "outcome = 'kept' AS indexed"
    )
    return text_search(index, workspace.requests(), coverage, carry=["indexed"]).select(
        *HIT_COLUMNS, "indexed"
    )


def fts_query_log(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Save the top 10 BM25 hits for each logged query, scoped to its tenant and using a stored index.

    Identical queries run once. Score bounds prune most documents of large tenants, and queries for small tenants
    read only that tenant's rows, so few postings of common terms are shuffled.
    """
    workspace = Workspace(spark, data_dir, database_dir)
    (index,) = workspace.stored_passages().indexes.ensure(
        IndexSpec.text("body", with_positions=False)
    )
    search = partial(text_search, index, rows=index.table_rows(), prune=True)
    hits = workspace.answer_log(["query_text"], search, within="tenant")
    return workspace.save("hits", hits.select("query_id", "rank", "row_id", "_score"))


def fts_long_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a BM25 search over long documents, using whole paragraphs as queries."""
    workspace = Workspace(spark, data_dir)
    documents = ScannedText(
        workspace.read("documents").withColumnRenamed("doc_id", "row_id"), ["text"]
    )
    hits = text_search(
        documents, QueryBatch(workspace.read("benchmark"), ["item_id"], text="text")
    )
    return hits.selectExpr("item_id", "rank", "row_id AS doc_id", "_score")


def search_after_delete(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Apply the edit log's delete requests to the table and its index, then search the remaining passages."""
    workspace = Workspace(spark, data_dir, database_dir)
    table = workspace.table("passages", PASSAGES_SCHEMA)
    edits = workspace.read("passage_edits")
    table.load(workspace.path("passages"), on_bad_vectors="keep")
    table.indexes.ensure(IndexSpec.text("body", with_positions=False))
    workspace.report(
        "delete",
        table.change(lambda df: deletions(requested_for_deletion(df, edits)), "delete"),
    )
    table.indexes.refresh(consolidate=True)
    return text_search(table.indexes["body_idx"], workspace.requests()).select(
        *HIT_COLUMNS
    )
