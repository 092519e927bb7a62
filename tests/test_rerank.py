"""The learned reranker and the measure of its quality."""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from seekframe import RankedLists
from seekframe.errors import SchemaError
from seekframe.jobs.reranking import rerank_learned
from seekframe.operators.learned_rerank import compute_pairwise_quality
from tests.support import connect_duckdb, values

IS_HELD_OUT = (
    "query_id NOT IN (SELECT query_id FROM query_log WHERE asked_at < '2025-07-21')"
)


def test_lists_need_row_ids(spark):
    with pytest.raises(SchemaError, match="row_id"):
        RankedLists.from_candidates(
            spark.sql("SELECT 1 AS q, 1 AS list_no, 0 AS place"), ["q"], "place"
        )


def test_pairwise_quality_equals_counting_pairs(spark, tight_limits):
    dice = random.Random(2)
    rows = [
        (dice.choice([0, 0, 1, 2, n]), n, float(dice.randrange(6)), dice.randrange(4))
        for n in range(150)
    ]
    frame = spark.createDataFrame(
        rows, "q int, row_id long, _relevance_score double, grade int"
    )
    wins = [
        (a[2] > b[2]) + (a[2] == b[2]) / 2
        for a in rows
        for b in rows
        if a[0] == b[0] and a[3] > b[3]
    ]
    assert compute_pairwise_quality(frame.drop("grade"), frame, ["q"]) == (
        len(wins),
        pytest.approx(sum(wins) / len(wins)),
    )


def test_the_model_ranks_held_out_queries_well_without_seeing_their_grades(
    spark, sample_dir, tmp_path
):
    ranked = rerank_learned(spark, sample_dir, str(tmp_path / "database"))
    with connect_duckdb(sample_dir) as db:
        db.register("result", ranked.toArrow())
        ((pairs, accuracy),) = db.execute(
            f"""WITH graded AS (
                    SELECT query_id, _relevance_score AS score, avg(grade) AS grade
                    FROM result JOIN relevance_grades USING (query_id, row_id) WHERE {IS_HELD_OUT}
                    GROUP BY query_id, row_id, score)
                SELECT count(*), avg((sign(a.score - b.score) + 1) / 2)
                FROM graded a JOIN graded b ON a.query_id = b.query_id AND a.grade > b.grade"""
        ).fetchall()
        flipped = f"SELECT * REPLACE (if({IS_HELD_OUT}, 3 - grade, grade) AS grade) FROM relevance_grades"
        db.execute(f"COPY ({flipped}) TO '{tmp_path}/relevance_grades.parquet'")
    assert pairs >= 200 and accuracy >= 0.75
    (report,) = (tmp_path / "database" / "reports").glob("held_out_quality-*.json")
    assert json.loads(report.read_text()) == {
        "pairs": pairs,
        "accuracy": pytest.approx(accuracy),
    }

    for name in ("passages", "query_log", "candidate_hits"):
        pq.write_table(
            pq.read_table(Path(sample_dir) / f"{name}.parquet"),
            tmp_path / f"{name}.parquet",
        )
    retrained = rerank_learned(spark, str(tmp_path))
    scores, again = (
        values(run.orderBy("query_id", "row_id"), "_relevance_score")
        for run in (ranked, retrained)
    )
    assert again == pytest.approx(scores)
