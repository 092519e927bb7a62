"""Test the corpus jobs on the sample tables against reference SQL, brute force or held-out labels."""

import hashlib
import math
import zlib
from collections import Counter
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from seekframe.llm import queries, queries_sql
from tests.llm.corpora import ODD_TEXTS, lower_words
from tests.llm.test_quality import word_statistics
from tests.llm.test_repeats import expected_removals
from tests.support import as_multiset, connect_duckdb


def column_by_id(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by("doc_id")
    return dict(
        zip(table["doc_id"].to_pylist(), table[column].to_pylist(), strict=True)
    )


@pytest.fixture(scope="module")
def texts(sample_dir):
    return column_by_id(sample_dir, "documents", "text")


@pytest.fixture
def run(spark, sample_dir, texts):
    def run_job(job):
        rows = sorted(job(spark, sample_dir).collect())
        assert [row.doc_id for row in rows] == list(texts)
        return rows

    return run_job


@pytest.mark.parametrize("name", ["near_duplicate_report", "contamination_report"])
def test_jobs_match_reference_sql(run, sample_dir, name):
    with connect_duckdb(sample_dir) as db:
        expected = db.execute(getattr(queries_sql, name.upper())).fetchall()
    assert as_multiset(run(getattr(queries, name))) == as_multiset(expected)


def test_language_model_beats_unigram_baseline_on_held_out_documents(run, texts):
    rows = run(queries.language_model_report)
    held_out = [row for row in rows if zlib.crc32(str(row.doc_id).encode()) % 7 == 2]
    assert held_out == [row for row in rows if row.held_out]
    assert all(row.n_tokens == len(lower_words(texts[row.doc_id])) + 1 for row in rows)
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    tokens = {doc_id: [*lower_words(text), "\tend"] for doc_id, text in texts.items()}
    counts = Counter(
        token for row in rows if not row.held_out for token in tokens[row.doc_id]
    )
    for row in rows:
        train_counts = [counts[token] for token in tokens[row.doc_id]]
        base_score = sum(
            math.log10((count + 1) / (row.train_tokens + len(counts) + 1))
            for count in train_counts
        )
        assert (row.n_known, row.base_score) == (
            sum(map(bool, train_counts)),
            pytest.approx(base_score, rel=1e-10),
        )
    assert sum(row.score > row.base_score for row in held_out) >= 0.9 * len(held_out)


def test_piece_ids_and_token_counts_match_reference_tokenizers(run, texts):
    piece_ids = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.PIECE_MODEL)
    ).encode([*texts.values()])
    assert [(row.ids, row.round_trip) for row in run(queries.piece_round_trip)] == [
        (ids, True) for ids in piece_ids
    ]
    tokenizer = Tokenizer.from_file(
        queries.get_tokenizer_path(queries.COUNTING_TOKENIZER)
    )
    counts = map(
        len, tokenizer.encode_batch([*texts.values()], add_special_tokens=False)
    )
    assert [row[2:] for row in run(queries.token_count_report)] == [
        (count, count > 2048) for count in counts
    ]


def test_repeat_report_matches_brute_force(run, texts):
    expected = expected_removals(texts.values(), texts, 50)
    digests = [
        (n_bytes, n_removed, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for n_bytes, n_removed, spans, kept_bytes in expected
    ]
    assert [row[1:] for row in run(queries.repeat_report)] == digests


def test_compression_filter_keeps_high_quality_documents(run, texts, sample_dir):
    rows = run(queries.quality_report)
    quality = column_by_id(sample_dir, "labels", "quality")
    assert [row[1:7] for row in rows] == list(map(word_statistics, texts.values()))
    assert all(
        row.kept for row in rows if quality.get(row.doc_id) and not row.base_failed
    )


def test_compression_filter_rejects_most_low_quality_documents_passing_base_rules(
    run, sample_dir
):
    quality = column_by_id(sample_dir, "labels", "quality")
    low_quality_rows = [
        row
        for row in run(queries.quality_report)
        if quality.get(row.doc_id) == 0 and not row.base_failed
    ]
    assert sum(not row.kept for row in low_quality_rows) > len(low_quality_rows) / 2


def test_toxicity_precision_and_recall_on_held_out_labels(run, sample_dir):
    toxic_labels = column_by_id(sample_dir, "labels", "toxic")
    confusion = Counter(
        (row.predicted, toxic_labels.get(row.doc_id))
        for row in run(queries.toxicity_report)
        if row.held_out
    )
    assert confusion[1, 1] >= 0.85 * (confusion[1, 1] + confusion[1, 0])
    assert confusion[1, 1] >= 0.7 * (confusion[1, 1] + confusion[0, 1])


def test_adding_shard_moves_rows_only_to_new_shard(run, texts):
    rows = run(queries.shard_plan)
    assert [row[1:3] for row in rows] == [
        (len(data) + 1, zlib.crc32(data)) for data in map(str.encode, texts.values())
    ]
    assert {row.shard for row in rows} == set(range(16))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {16}


def test_conversation_digests_match_brute_force(spark, sample_dir):
    def sha256(texts):
        return hashlib.sha256("".join(texts).encode()).hexdigest()

    # Synthetic edge cases: turns that are null, empty or contain turn markers.
    texts = [None, "", "</turn>\n<turn assistant>", r"<\/turn> <image>", *ODD_TEXTS]
    rows = [
        (-1, turn, ["user", "assistant"][turn % 2], text)
        for turn, text in enumerate(texts)
    ]
    sample_table = pq.read_table(
        f"{sample_dir}/conversations.parquet",
        columns=["conv_id", "turn", "role", "text"],
    )
    rows += [tuple(row.values()) for row in sample_table.to_pylist()]
    expected = []
    for conv_id, conv_rows in groupby(
        sorted((*row[:3], row[3] or "") for row in rows), lambda row: row[0]
    ):
        turns = [row[2:] for row in conv_rows]
        responses = [text for role, text in turns if role == "assistant"]
        lines = (f"{role}\n{text}\n" for role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(lines),
                len("".join(responses)),
                sha256(responses),
            )
        )
    turns = spark.createDataFrame(
        rows, "conv_id long, turn int, role string, text string"
    )
    assert (
        sorted(row[:5] for row in queries.compute_conversation_digests(turns).collect())
        == expected
    )
