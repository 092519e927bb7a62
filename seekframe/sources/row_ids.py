"""Assign ids to new rows within the write task, without a count or shuffle."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seekframe.columns import ROW_ID

_ROW_ID_LIMIT = 2**63
# Ids are unique but not consecutive: each write task gets its own block of 2 ** 33 ids.
_MIN_FREE_IDS = 2**53
_ID_BUCKET_BITS = 48


def find_free_row_ids(next_row_id: int, load_records: Callable[[], DataFrame]) -> range:
    """Return a range of unused row ids, normally all ids from ``next_row_id`` onward.

    If user-supplied ids are too close to the upper limit, fall back to the largest gap between existing ids.
    """
    if _ROW_ID_LIMIT - next_row_id >= _MIN_FREE_IDS:
        return range(next_row_id, _ROW_ID_LIMIT)
    bucket_limit = _ROW_ID_LIMIT >> _ID_BUCKET_BITS
    buckets = (
        load_records()
        .selectExpr(f"shiftright({ROW_ID}, {_ID_BUCKET_BITS})")
        .distinct()
        .take(2 * bucket_limit)
    )
    boundaries = [
        -bucket_limit - 1,
        *sorted(bucket for (bucket,) in buckets),
        bucket_limit,
    ]
    lower, upper = max(pairwise(boundaries), key=lambda pair: pair[1] - pair[0])
    return range((lower + 1) << _ID_BUCKET_BITS, upper << _ID_BUCKET_BITS)


def assign_row_ids(records: DataFrame, free: range) -> DataFrame:
    """Replace each null row id with a unique id from the ``free`` range."""
    id_expr = f"if(_serial < {free.stop - free.start}, {free.start}L + _serial, raise_error('no free row id is left'))"
    numbered_df = records.selectExpr("*", "monotonically_increasing_id() AS _serial")
    return numbered_df.withColumn(
        ROW_ID, F.expr(f"coalesce({ROW_ID}, {id_expr})")
    ).drop("_serial")
