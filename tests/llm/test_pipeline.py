"""Test the pipeline on a synthetic corpus designed to exercise every stage."""

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from seekframe.llm.queries import PIECE_MODEL, get_tokenizer_path
from tests.llm.corpora import generate_prose, write_table

ITEM = generate_prose(20, 100)
PASSAGE = f"[{generate_prose(60, 101)}]"
CONFLICTING_COLUMN_NAMES = [
    "kept",
    "n_words",
    "n_removed",
    "contaminated",
    "original",
    "leader",
    "with.dot",
]


@pytest.fixture
def run_on(spark, tmp_path):
    def run_pipeline(rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn(
            "n_chars", F.char_length("text")
        )
        docs.withColumns(
            dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine"))
        ).write.parquet(str(tmp_path / "documents.parquet"))
        benchmark = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
        benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
        result = corpus_pipeline.run(spark, str(tmp_path))
        assert result.columns == [
            "doc_id",
            "text",
            "n_chars",
            *CONFLICTING_COLUMN_NAMES,
            "ids",
            "n_tokens",
        ]
        return result.collect()

    return run_pipeline


def test_applies_every_stage_and_preserves_clean_documents(run_on):
    clean_docs = {
        1: generate_prose(200, 1),
        2: f"{generate_prose(90, 2)} {PASSAGE}",
        3: generate_prose(40_000, 3),
        None: generate_prose(70, 4),
    }
    dirty_docs = [
        (10, None),
        (11, ""),
        (12, "spam and eggs " * 100),
        (1, clean_docs[1]),
        (13, f"{clean_docs[1]} The end."),
        (14, f"{generate_prose(80, 5)}\t{PASSAGE}{generate_prose(10, 6)}"),
        (15, clean_docs[3][5000:6000]),
        (16, f"{generate_prose(80, 7)} {ITEM.replace('a', 'A')}"),
    ]
    rows = run_on([*clean_docs.items(), *dirty_docs])
    assert len(rows) == 5
    assert {row.doc_id: row.text for row in rows} == {
        **clean_docs,
        14: f"{generate_prose(80, 5)}\t{generate_prose(10, 6)}",
    }
    reference_tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path(PIECE_MODEL)
    )
    for row in rows:
        assert (row.ids, row.n_chars) == (
            reference_tokenizer.encode(row.text),
            len(row.text),
        )
        assert {row[name] for name in CONFLICTING_COLUMN_NAMES} == {"mine"}


def test_empty_corpus_returns_no_rows(run_on):
    assert run_on([]) == []


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_rules", [3, 3, 4]),
        ("near_duplicates", [1, 2, 3, 4]),
        ("repeated_passages", [1, 2, 3, 3, 4]),
        ("decontamination", [1, 2, 3, 3, 4]),
        ("sentence_pieces", [1, 2, 3, 3, 4]),
    ],
)
def test_each_stage_handles_null_empty_long_and_duplicate_rows(
    spark, tmp_path, name, kept
):
    write_table(tmp_path, "benchmark", [(1, ITEM)], "item_id long, text string")
    texts = {1: None, 2: "", 3: generate_prose(80, 1), 4: generate_prose(50_000, 2)}
    docs = spark.createDataFrame(
        [(doc_id, texts[doc_id]) for doc_id in (1, 2, 3, 3, 4)],
        "doc_id long, text string",
    )
    rows = sorted(
        dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path)).collect()
    )
    assert [row[:2] for row in rows] == [(doc_id, texts[doc_id]) for doc_id in kept]
