"""Row counts for many filters at once, computed from pre-aggregated rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW_COUNT = "row_count"


class TimeRange(NamedTuple):
    """The rows' timestamp column, and the filter columns that hold its inclusive start and exclusive end."""

    column: str
    start: str
    end: str


def count_matching(
    rows: DataFrame,
    filters: DataFrame,
    keys: Sequence[str],
    match_columns: Sequence[str],
    time_range: TimeRange,
) -> DataFrame:
    """Return each filter's ``keys`` and the ``row_count`` of the rows that match it.

    A filter requires equal values in ``match_columns`` and a timestamp within its ``time_range``. A null
    in the filter is a wildcard; a null in the row fails any constraint on that column.

    Rows are pre-aggregated by day, so each filter sums daily counts instead of individual rows. Exact
    timestamps are compared only on the two boundary days of its time range.
    """
    pattern = f"struct({', '.join(match_columns)})"
    criteria_df = filters.selectExpr(
        *keys,
        f"{pattern} AS _shape",
        f"{time_range.start} AS _start",
        f"{time_range.end} AS _end",
    )
    dated_df = rows.selectExpr(
        *match_columns,
        f"{time_range.column} AS _time",
        f"to_date({time_range.column}) AS _day",
    )

    daily_counts = dated_df.groupBy(*match_columns, "_day").agg(
        F.expr(f"count(*) AS {ROW_COUNT}")
    )
    full_day_counts = (
        _expand_by_filter_pattern(daily_counts, match_columns)
        .groupBy("_shape", "_day")
        .agg(F.sum(ROW_COUNT).alias(ROW_COUNT))
        .join(criteria_df, "_shape")
        .where(
            "(_start IS NULL OR _day > to_date(_start)) AND (_end IS NULL OR _day < to_date(_end))"
        )
    )
    boundary_days = criteria_df.selectExpr(
        "*", "explode(array_distinct(array(to_date(_start), to_date(_end)))) AS _day"
    )
    boundary_rows = (
        _expand_by_filter_pattern(
            dated_df.join(boundary_days.select("_day").distinct(), "_day", "left_semi"),
            match_columns,
        )
        .join(boundary_days, ["_shape", "_day"])
        .where("(_start IS NULL OR _time >= _start) AND (_end IS NULL OR _time < _end)")
    )
    partial_counts = full_day_counts.select(*keys, ROW_COUNT).union(
        boundary_rows.selectExpr(*keys, "1L")
    )
    return (
        partial_counts.union(filters.selectExpr(*keys, "0L"))
        .groupBy(*keys)
        .agg(F.sum(ROW_COUNT).alias(ROW_COUNT))
    )


def _expand_by_filter_pattern(
    rows: DataFrame, match_columns: Sequence[str]
) -> DataFrame:
    """Explode each row into every filter pattern (``_shape``) it matches: per column, its value or a null wildcard."""
    for name in match_columns:
        rows = rows.withColumn(
            name,
            F.expr(f"explode(if({name} IS NULL, array({name}), array({name}, NULL)))"),
        )
    return rows.withColumn("_shape", F.expr(f"struct({', '.join(match_columns)})"))
