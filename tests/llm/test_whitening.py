"""Test whitening against exact arithmetic and NumPy's eigendecomposition."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from seekframe.llm.eigenvectors import compute_eigenpairs, pivoted_cholesky
from seekframe.llm.model_files import load_model, save_model
from seekframe.llm.queries import whitening_report
from seekframe.llm.whitening import (
    RANK_TOLERANCE,
    Moments,
    fit_whitening,
    identity_error,
    compute_moments,
    whiten,
    whitening_from_moments,
)
from tests.llm.corpora import write_table
from tests.support import physical_plan

INVALID_VECTORS = [
    None,
    [],
    [1.0],
    [1.0, None, 1.0],
    [math.nan, 1.0, 1.0],
    [1.0, math.inf, 1.0],
    [1.0, 1.0, -math.inf],
]


def frame(spark, vectors):
    return spark.createDataFrame(
        list(enumerate(vectors)), "vec_id long, embedding array<double>"
    ).repartition(3)


@pytest.mark.parametrize("size, rank", [(1, 1), (2, 0), (7, 7), (12, 5), (64, 64)])
def test_eigenpairs_match_numpy(size, rank):
    points = np.random.default_rng(size).normal(size=(size, rank))
    scatter = points @ points.T
    tolerance = RANK_TOLERANCE * scatter.diagonal()
    factor = pivoted_cholesky(scatter, tolerance)
    assert factor @ factor.T == pytest.approx(scatter)
    assert np.count_nonzero(factor, axis=0).tolist() == list(
        range(size, size - rank, -1)
    )
    eigenvalues, eigenvectors = compute_eigenpairs(scatter, tolerance)
    assert eigenvalues == pytest.approx(np.linalg.eigvalsh(scatter)[::-1][:rank])
    assert eigenvectors.T @ eigenvectors == pytest.approx(np.eye(rank), abs=1e-13)
    assert scatter @ eigenvectors == pytest.approx(
        eigenvectors * eigenvalues, abs=1e-11
    )


def test_tiny_eigenvalues_retain_relative_accuracy():
    points = np.random.default_rng(1).normal(size=(6, 40))
    scales = 1e4 ** np.array([0, 5, -3, 2, -1, -3])
    scatter = points @ points.T * np.outer(scales, scales)
    eigenvalues, _ = compute_eigenpairs(scatter, RANK_TOLERANCE * scatter.diagonal())
    assert eigenvalues.prod() == pytest.approx(
        np.linalg.det(points @ points.T), rel=1e-12
    )


def test_whitens_correlated_vectors_with_large_mean(spark):
    rng = np.random.default_rng(2)
    points = 1e9 + rng.normal(size=(300, 3)) @ rng.normal(size=(3, 3))
    points[:100] = points[0]
    df = frame(spark, [*points.tolist(), *INVALID_VECTORS]).withColumns(
        dict.fromkeys(["whitened", "vector"], F.lit("mine"))
    )
    model = fit_whitening(df)
    whitened_df = whiten(df, model)
    rows = sorted(whitened_df.collect())
    assert [(row.whitened, row.vector) for row in rows[300:]] == [(None, "mine")] * len(
        INVALID_VECTORS
    )
    assert np.cov(
        [row.whitened for row in rows[:300]], rowvar=False, bias=True
    ) == pytest.approx(np.eye(3), abs=1e-9)
    assert (model.count, model.explained.sum()) == (300, pytest.approx(1))
    assert identity_error(whitened_df, model) < 1e-9
    assert identity_error(
        whiten(frame(spark, (2 * points - 1e9).tolist()), model), model
    ) == pytest.approx(3)
    assert "Exchange" not in physical_plan(
        whiten(spark.range(2).selectExpr("array(id, id, id) AS embedding"), model)
    )


@pytest.mark.parametrize(
    "vectors, variances",
    [
        ([], []),
        ([None, [math.nan]], []),
        ([[0.1, 0.7]] * 77, []),
        ([[step / 10, step / 10, 5.0] for step in (-1, 0, 1, 4)], [0.07]),
        ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], [0.5, 0.5]),
    ],
)
def test_drops_zero_variance_components(spark, vectors, variances):
    df = frame(spark, vectors)
    model = fit_whitening(df)
    assert model.variances.tolist() == pytest.approx(variances)
    assert len(whiten(df, model).collect()) == len(vectors)
    assert identity_error(whiten(df, model), model) < 1e-12


def test_incremental_fit_matches_full_fit(spark, tmp_path):
    rng, moments = np.random.default_rng(5), None
    batches = [
        1e6 + shift + rng.normal(size=(size, 3))
        for shift, size in [(0, 0), (0, 1), (40, 200), (-3, 90)]
    ]
    for batch_id, points in enumerate([*batches, np.empty((0, 3))]):
        df = frame(spark, [*points.tolist(), *INVALID_VECTORS * (batch_id > 1)])
        path = str(tmp_path / f"{batch_id}.npz")
        save_model(spark, compute_moments(df, earlier=moments), path)
        moments = load_model(spark, Moments, path)
    points = np.concatenate(batches)
    model = whitening_from_moments(moments)
    assert model.count == len(points) and model.mean == pytest.approx(
        points.mean(axis=0), abs=1e-8
    )
    assert model.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(points.T, bias=True))[::-1], rel=1e-8
    )
    assert identity_error(whiten(frame(spark, points.tolist()), model), model) < 1e-8
    with pytest.raises(ValueError, match="dimensions"):
        moments + Moments(1, np.zeros(1), np.zeros((1, 1)))


def expected_report(vectors):
    """Map each (vec_id, component) to its n, deviation, absolute whitened coordinate and explained variance ratio."""
    quantized = np.array(
        [
            [math.floor(1024 * value) + 100_000 for value in vector]
            for vector in vectors.values()
        ],
        object,
    )
    scaled_centered = len(quantized) * quantized - quantized.sum(axis=0)
    count = len(quantized)
    centered = (scaled_centered / count).astype(float)
    eigenvalues, eigenvectors = np.linalg.eigh(centered.T @ centered / count)
    return {
        (vec_id, component): (
            count,
            deviation if deviation < 2**63 else None,
            magnitude,
            eigenvalues[-component] / eigenvalues.sum(),
        )
        for component in range(1, min(8, np.linalg.matrix_rank(centered)) + 1)
        for vec_id, deviation, magnitude in zip(
            vectors,
            (scaled_centered**2).sum(axis=1),
            abs(centered @ eigenvectors[:, -component])
            / eigenvalues[-component] ** 0.5,
            strict=True,
        )
    }


def assert_report_equals_brute_force(spark, data_dir, vectors):
    rows = whitening_report(spark, str(data_dir)).collect()
    expected = expected_report(vectors)
    assert sorted(row[:2] for row in rows) == sorted(expected)
    for row in rows:
        assert (row.n, row.deviation) == expected[row[:2]][:2]
        assert (abs(row.whitened), row.explained) == pytest.approx(
            expected[row[:2]][2:], abs=1e-9
        )
    assert (
        len({row.identity_error for row in rows}) == 1
        and rows[0].identity_error < 1e-10
    )


def test_report_matches_brute_force(spark, sample_dir):
    sample_rows = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    assert_report_equals_brute_force(
        spark, sample_dir, {row["vec_id"]: row["embedding"] for row in sample_rows}
    )


@pytest.mark.parametrize("scale", [1, 2**20])
def test_report_skips_invalid_vectors_and_nulls_overflowing_sums(
    spark, tmp_path, scale
):
    valid_vectors = (
        (scale * np.random.default_rng(3).normal(size=(9, 3)))
        .astype(np.float32)
        .tolist()
    )
    write_table(
        tmp_path,
        "embeddings",
        list(enumerate([*valid_vectors, *INVALID_VECTORS])),
        "vec_id long, embedding array<float>",
    )
    assert_report_equals_brute_force(spark, tmp_path, dict(enumerate(valid_vectors)))


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 2])
def test_report_is_empty_without_variance(spark, tmp_path, vectors):
    write_table(
        tmp_path,
        "embeddings",
        list(enumerate(vectors)),
        "vec_id long, embedding array<float>",
    )
    report_df = whitening_report(spark, str(tmp_path))
    assert report_df.collect() == []
    assert [dtype for _, dtype in report_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
