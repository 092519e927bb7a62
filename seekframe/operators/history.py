"""Table history as row versions with validity intervals (SCD Type 2), so one join can search every past state."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seekframe.columns import ROW_ID
from seekframe.operators.ranking import first_per_key, with_next_value
from seekframe.operators.skew import has_hot_key, salted_join

VALID_FROM = "valid_from"
VALID_TO = "valid_to"
COPIES = "copies"


def build_upsert_history(
    stored_df: DataFrame,
    changes: DataFrame,
    key: str,
    columns: Sequence[str],
    time_column: str,
    sequence_column: str,
) -> DataFrame:
    """Return every row version produced by upserting ``changes`` into ``stored_df`` in ``time_column`` order.

    The result has ``key``, ``columns``, ``valid_from`` (inclusive) and ``valid_to`` (exclusive), with null
    for an open bound. Stored rows keep their ``row_id``. Each change appears once, with a null ``row_id``
    and the number of rows it applies to as ``copies``. Among changes with the same key and timestamp,
    the one with the highest ``sequence_column`` value is kept.
    """
    deduplicated_df = first_per_key(
        changes.select(key, time_column, sequence_column, *columns),
        [key, time_column],
        [F.desc(sequence_column)],
    )
    key_counts = stored_df.groupBy(key).agg(F.expr(f"count(*) AS {COPIES}"))
    counted_df = salted_join(deduplicated_df, key_counts, [key], [time_column], "left")
    new_versions = with_next_value(
        counted_df, [key], time_column, VALID_TO, has_hot_key(changes, [key])
    )
    first_change_times = changes.groupBy(key).agg(F.min(time_column).alias(VALID_TO))
    initial_versions = salted_join(
        stored_df, first_change_times, [key], [ROW_ID], "left"
    )
    return initial_versions.selectExpr(
        key, *columns, ROW_ID, f"NULL AS {VALID_FROM}", VALID_TO, f"1L AS {COPIES}"
    ).union(
        new_versions.selectExpr(
            key, *columns, "NULL", time_column, VALID_TO, f"coalesce({COPIES}, 1)"
        )
    )


@dataclass(frozen=True)
class ValidAt:
    """Point-in-time filter for the history rows valid at the query's ``time``. A null time matches no rows."""

    time: str

    row_columns = (VALID_FROM, VALID_TO)

    @property
    def query_columns(self) -> list[str]:
        """The query's timestamp column."""
        return [self.time]

    def admits(self, queries: pa.RecordBatch, rows: pa.RecordBatch) -> np.ndarray:
        """Return a boolean mask (queries by rows) of the rows valid at each query's time."""
        int64_limits = np.iinfo(np.int64)
        start = rows[VALID_FROM].cast(pa.int64()).fill_null(int64_limits.min).to_numpy()
        end = rows[VALID_TO].cast(pa.int64()).fill_null(int64_limits.max).to_numpy()
        query_time = (
            queries[self.time]
            .cast(pa.int64())
            .fill_null(int64_limits.max)
            .to_numpy()[:, None]
        )
        return (start <= query_time) & (query_time < end)
