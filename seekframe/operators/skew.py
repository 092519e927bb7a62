"""Hot key detection, and salted joins that spread each hot key across multiple tasks.

Spark splits skewed join partitions by size in bytes. This misses narrow rows that the join makes wide
or expensive, such as a million IDs that all join to the same vector.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seekframe.columns import ROW_ID, quoted
from seekframe.operators.sieve import prefilter_by_keys
from seekframe.session import (
    MAX_BROADCAST_ROWS,
    can_broadcast,
    estimated_bytes,
    fits_broadcast,
    materialize,
    cpu_bound_partition_count,
)

SALT = "_salt"

# A key with more rows than this is hot. Inputs smaller than HARMLESS_BYTES are not checked for skew.
MAX_GROUP_ROWS = 25_000
HARMLESS_BYTES = 1024 * 1024
SALTS_PER_GROUP = 8
_SEEN_PER_GROUP = 100


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, keys))})"


def _estimate_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each hot key's hash (``_key``) and estimated size in multiples of ``MAX_GROUP_ROWS`` (``_groups``).

    The estimate comes from a small sample. It only affects how work is partitioned, never the results.
    """
    fraction = min(1.0, _SEEN_PER_GROUP / MAX_GROUP_ROWS)
    sample_counts_df = (
        rows.selectExpr(f"{_key_hash(keys)} AS _key")
        .sample(fraction, seed=0)
        .groupBy("_key")
        .count()
    )
    return sample_counts_df.selectExpr(
        "_key", f"ceil(count / {MAX_GROUP_ROWS * fraction}D) AS _groups"
    ).where("_groups > 1")


def has_hot_key(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any group is too large for a single task."""
    return (
        estimated_bytes(rows) >= HARMLESS_BYTES
        and not _estimate_hot_keys(rows, keys).isEmpty()
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each hot key's hash (``_key``) and salt count (``_salts``), materialized so that all readers agree.

    The threshold for a hot key is doubled until the result is small enough to broadcast. This is safe because when
    millions of keys are large, none of those keys causes skew on its own.
    """
    hot_keys_df = materialize(_estimate_hot_keys(rows, keys))
    threshold = 1
    while hot_keys_df.where(f"_groups > {threshold}").count() > MAX_BROADCAST_ROWS:
        threshold *= 2
    return hot_keys_df.where(f"_groups > {threshold}").selectExpr(
        "_key", f"{SALTS_PER_GROUP} * _groups AS _salts"
    )


def salt_join_inputs(
    many: DataFrame, few: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> list[DataFrame]:
    """Add a ``_salt`` column to both sides of a join, for use as an additional join key.

    Rows of ``many`` with a hot key are salted by a hash of their ``spread_by`` columns, and the
    matching rows of ``few`` are replicated for each salt value.
    """
    if not has_hot_key(many, keys):
        return [df.selectExpr("*", f"0L AS {SALT}") for df in (many, few)]
    hot_keys_df = F.broadcast(find_hot_keys(many, keys))
    key_hash = F.xxhash64(
        *(F.col(quoted(name)).cast(many.schema[name].dataType) for name in keys)
    )

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = df.withColumn("_key", key_hash).join(hot_keys_df, "_key", "left")
        return joined_df.selectExpr(*map(quoted, df.columns), f"{salt_expr} AS {SALT}")

    replicated_df = with_salt(few, "explode(sequence(0L, coalesce(_salts, 1) - 1))")
    return [
        with_salt(many, f"pmod({_key_hash(spread_by)}, coalesce(_salts, 1))"),
        replicated_df.repartition(
            cpu_bound_partition_count(few.sparkSession), *map(quoted, keys), SALT
        ),
    ]


def salted_join(
    many: DataFrame,
    few: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner, left, semi or anti join ``many``, which may have hot keys, with ``few``; see ``salt_join_inputs``."""
    left_df, right_df = salt_join_inputs(many, few, keys, spread_by)
    return left_df.join(right_df, [*keys, SALT], how).drop(SALT)


def filter_by_keys(
    rows: DataFrame,
    keys: DataFrame,
    how: str,
    spread_by: Sequence[str] = (ROW_ID,),
    counted: int | None = None,
) -> DataFrame:
    """Semi or anti join ``rows``, which may have hot keys, on all columns of ``keys``.

    Keys that pass a size check are broadcast, so the rows are read once and not shuffled. Otherwise the join is
    salted, and a semi join shuffles only the rows that pass a Bloom filter of the keys. For fixed-width keys, passing
    their row count as ``counted`` avoids reading them for the size check.
    """
    if fits_broadcast(keys) if counted is None else can_broadcast(keys, counted):
        joined_df = rows.join(F.broadcast(keys), keys.columns, how)
    else:
        candidates_df = prefilter_by_keys(rows, keys) if how == "left_semi" else rows
        joined_df = salted_join(
            candidates_df, keys.distinct(), keys.columns, spread_by, how
        )
    return joined_df.selectExpr(*map(quoted, rows.columns))
