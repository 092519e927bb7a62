"""Test grid points, sums and deviations against Python's arbitrary-precision integers."""

import math

from seekframe.llm.grid import compute_exact_sums, with_grid_point, with_deviation
from tests.support import values


def points(spark, rows):
    return spark.createDataFrame([(row,) for row in rows], "point array<long>")


def test_floors_entries_and_maps_invalid_vectors_to_empty_points(spark):
    invalid_vectors = [
        None,
        [],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf],
        [2.0**52],
        [1.7e308],
    ]
    df = spark.createDataFrame(
        [(vector,) for vector in [[-1e-9, 0.5, 2.0**51], *invalid_vectors]],
        "embedding array<double>",
    )
    assert values(with_grid_point(df.coalesce(1)), "point") == [
        [99_999, 100_512, 2**61 + 100_000]
    ] + [[]] * len(invalid_vectors)


def test_sums_are_exact_beyond_long_range(spark):
    rows = [[2**62 - offset, offset - 2**62, -offset] for offset in range(50)]
    assert compute_exact_sums(points(spark, rows), 3) == list(
        map(sum, zip(*rows, strict=True))
    )


def test_deviation_is_exact_within_long_range_and_null_on_overflow(spark):
    overflow_boundary = math.isqrt(2**63) // 3
    sums = [7, -8]
    rows = [
        [x, -3]
        for x in (
            0,
            -5,
            *range(overflow_boundary, overflow_boundary + 6),
            2**32 // 3 + 3,
            2**32 + 2,
            2**61,
            -(2**61),
        )
    ]
    exact_deviations = [
        sum((3 * entry - total) ** 2 for entry, total in zip(row, sums, strict=True))
        for row in rows
    ]
    expected = [
        deviation if deviation < 2**63 else None for deviation in exact_deviations
    ]
    assert values(with_deviation(points(spark, rows), 3, sums), "deviation") == expected
    assert expected[2] and expected[7] is None
