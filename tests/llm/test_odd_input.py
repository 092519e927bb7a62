"""Test that all operators handle empty tables, null and duplicate IDs, and conflicting column names."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from seekframe.llm.decontamination import find_contamination
from seekframe.llm.language_model import score_documents
from seekframe.llm.near_duplicates import group_near_duplicates
from seekframe.llm.quality import assess_quality
from seekframe.llm.quality_classifier import score_quality, train_quality
from seekframe.llm.queries import COUNTING_TOKENIZER, PIECE_MODEL, get_tokenizer_path
from seekframe.llm.repeats import remove_repeats
from seekframe.llm.sentence_pieces import decode_pieces, encode_pieces
from seekframe.llm.sharding import assign_shards
from seekframe.llm.token_counts import count_tokens
from seekframe.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpora import documents, generate_prose
from tests.support import as_multiset

OPERATORS = {
    "language model": score_documents,
    "pieces": lambda docs: decode_pieces(
        encode_pieces(docs, get_tokenizer_path(PIECE_MODEL)),
        get_tokenizer_path(PIECE_MODEL),
    ),
    "near duplicates": group_near_duplicates,
    "repeats": remove_repeats,
    "quality": assess_quality,
    "toxicity": lambda docs: score_toxicity(
        docs, train_toxicity(docs, docs.selectExpr("doc_id", "doc_id % 2 toxic"))
    ),
    "sharding": lambda docs: assign_shards(docs, 4, ties=["text"]),
    "decontamination": lambda docs: find_contamination(
        docs, docs.selectExpr("doc_id AS item_id", "text")
    ),
    "token counts": lambda docs: count_tokens(
        docs, get_tokenizer_path(COUNTING_TOKENIZER)
    ),
    "classifier": lambda docs: score_quality(
        docs, train_quality(docs, docs.selectExpr("doc_id", "1 AS quality"))
    ),
}
INTERNAL_COLUMN_NAMES = [
    "row",
    "rows",
    "to",
    "node",
    "count",
    "first",
    "size",
    "signature",
    "with.dot",
]


def check_operator(spark, operator):
    texts = [
        generate_prose(60, 1),
        generate_prose(60, 1),
        generate_prose(60, 2),
        generate_prose(60, 1),
        None,
        "",
        None,
    ]
    docs = documents(
        spark, texts, ids=[1, 1, 1, None, None, -(2**63), 2**63 - 1], partitions=2
    ).drop("row")
    baseline_df = operator(docs)
    expected = baseline_df.collect()
    assert len(expected) == len(texts)

    added_columns = [name for name in baseline_df.columns if name not in docs.columns]
    extended_df = operator(
        docs.withColumns(
            {
                name: F.create_map(F.lit("a"), F.lit(1))
                for name in added_columns + INTERNAL_COLUMN_NAMES
            }
        )
    )
    actual = [row.asDict() for row in extended_df.collect()]
    assert as_multiset(
        [row[name] for name in baseline_df.columns] for row in actual
    ) == as_multiset(expected)
    if "text" in baseline_df.columns:
        assert sorted(extended_df.columns) == sorted(
            baseline_df.columns + INTERNAL_COLUMN_NAMES
        )
        assert all(
            row[name] == {"a": 1} for row in actual for name in INTERNAL_COLUMN_NAMES
        )

    empty_df = operator(docs.limit(0))
    assert (empty_df.collect(), empty_df.dtypes) == ([], baseline_df.dtypes)


@pytest.fixture(scope="module")
def checks(spark):
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(check_operator, spark, operator)
            for name, operator in OPERATORS.items()
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows_column_conflicts_and_empty_input(checks, name):
    checks[name].result()
