"""Look up a small set of values or rows in a large DataFrame without shuffling it."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seekframe.columns import ROW_ID, sql_in_list, sql_literal, quoted
from seekframe.operators.sieve import prefilter_by_keys
from seekframe.operators.skew import salted_join
from seekframe.session import broadcast_if_small, fits_broadcast, materialize

MAX_PUSHED_VALUES = 4096
MAX_PUSHED_VALUE_BYTES = 4096

# A DataFrame with a ``row_id`` column, or a function that takes a small set of ids and returns at least the
# matching rows (all rows when given ``None``).
Fetchable = DataFrame | Callable[[DataFrame | None], DataFrame]


class LookupValues:
    """The distinct non-null values of a single-column DataFrame, used as a lookup filter.

    A small enough set is pushed down as an ``IN`` filter, which lets Spark skip partitions, row groups and pages.
    A larger set is applied as a semi join, or not at all if ``exactly`` is false. For numeric values, ``at_most`` is
    an upper bound on the distinct count. If it is small, the values are broadcast so the rows are not shuffled.
    """

    def __init__(
        self, values: DataFrame, exactly: bool = True, at_most: int | None = None
    ):
        self._exactly = exactly
        self._at_most = at_most
        self.values = values.toDF("value").where("value IS NOT NULL").distinct()

    @cached_property
    def _listed(self) -> dict[bytes, int] | None:
        """A mapping from each value's encoded text to its hash, or ``None`` if the values are too many or too long."""
        encoded = "binary(string(value))"
        encoded_or_null = (
            f"if(length({encoded}) <= {MAX_PUSHED_VALUE_BYTES}, {encoded}, NULL)"
        )
        collected = self.values.selectExpr(encoded_or_null, "xxhash64(value)").take(
            MAX_PUSHED_VALUES + 1
        )
        hash_by_value = {
            None if text is None else bytes(text): value_hash
            for text, value_hash in collected
        }
        return (
            None
            if len(collected) > MAX_PUSHED_VALUES or None in hash_by_value
            else hash_by_value
        )

    def as_texts(self) -> list[str] | None:
        """Return the lookup values as strings, or ``None`` if they exceed the pushdown limits."""
        return (
            None
            if self._listed is None
            else [text.decode(errors="replace") for text in self._listed]
        )

    def as_filter(self, column: str) -> str | None:
        """Return a SQL ``IN`` predicate on ``column``, or ``None`` if the values exceed the pushdown limits."""
        if self._listed is None:
            return None
        data_type = self.values.schema[0].dataType
        return sql_in_list(
            column, [sql_literal(text, data_type) for text in sorted(self._listed)]
        )

    def keep(self, rows: DataFrame, column: str) -> DataFrame:
        """Filter to the rows whose ``column`` matches a lookup value."""
        predicate = self.as_filter(column)
        if predicate is None and self._exactly:
            values = (
                self.values
                if self._at_most is None
                else broadcast_if_small(self.values, self._at_most)
            )
            return rows.join(values.toDF(column), column, "left_semi").select(
                *map(quoted, rows.columns)
            )
        return rows.where(predicate or "true")

    def keep_buckets(
        self, rows: DataFrame, column: str, bucket: str, buckets: int
    ) -> DataFrame:
        """Prune the buckets that contain no lookup value, regardless of how many values there are.

        The ``bucket`` column must hold the result of ``hash_bucket_sql(column, buckets)``.
        """
        data_type = rows.schema[column].dataType
        # Equal numbers of different types have different hashes.
        if self._listed is not None and data_type == self.values.schema[0].dataType:
            bucket_ids = {value_hash % buckets for value_hash in self._listed.values()}
        else:
            cast_values = self.values.select(F.col("value").try_cast(data_type))
            bucket_ids = {
                bucket_id
                for (bucket_id,) in cast_values.selectExpr(
                    hash_bucket_sql("value", buckets)
                )
                .distinct()
                .collect()
            }
        return rows.where(sql_in_list(bucket, sorted(bucket_ids)))


def filter_to_value_range(rows: DataFrame, other: DataFrame, column: str) -> DataFrame:
    """Filter ``rows`` to the min/max range of ``column`` in ``other``, so files outside that range are skipped."""
    quoted_col = quoted(column)
    data_type = other.schema[column].dataType
    bounds = other.selectExpr(
        f"binary(string(min({quoted_col})))", f"binary(string(max({quoted_col})))"
    ).first()
    if bounds[0] is None:
        return rows.limit(0)
    return rows.where(
        f"{quoted_col} BETWEEN {sql_literal(bounds[0], data_type)} AND {sql_literal(bounds[1], data_type)}"
    )


def with_columns(hits: DataFrame, rows: Fetchable, columns: Sequence[str]) -> DataFrame:
    """Fetch columns of ``rows`` for the final hits only. The hits are materialized first; see ``fetch``."""
    return fetch(materialize(hits), rows, columns)


def fetch(
    materialized_hits: DataFrame, rows: Fetchable, columns: Sequence[str]
) -> DataFrame:
    """Join hits to the given columns of their rows. The hits must be cheap to re-read.

    If the hits are small enough they are broadcast, so the table is not shuffled and a stored table reads only the
    pages that may contain them. Otherwise the rows are prefiltered by hit id before the shuffle, and the join is
    salted because many hits may reference the same row.
    """
    use_broadcast = fits_broadcast(materialized_hits)
    if not isinstance(rows, DataFrame):
        rows = rows(materialized_hits if use_broadcast else None)
    rows = rows.selectExpr(ROW_ID, *map(quoted, columns))
    if use_broadcast:
        return F.broadcast(materialized_hits).join(rows, ROW_ID)
    return salted_join(
        materialized_hits,
        prefilter_by_keys(rows, materialized_hits.select(ROW_ID)),
        [ROW_ID],
        materialized_hits.columns,
    )


def hash_bucket_sql(column: str, buckets: int) -> str:
    """Return a SQL expression for the hash bucket of ``column``."""
    return f"CAST(pmod(xxhash64({quoted(column)}), {buckets}) AS INT)"
