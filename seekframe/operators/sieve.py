"""Prefiltering of rows against a large key set in the scan stage, before any shuffle.

A key set too large to broadcast still fits in a blocked Bloom filter (Putze et al., 2007). A key's hash selects one
block and one bit in each of its words. An aggregation sets these bits and a broadcast join on the block tests them, so
the filter is an ordinary table of bounded size and no row leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType

from seekframe.columns import quoted
from seekframe.session import materialize

# With this many keys per block, the false positive rate is below 0.1%.
KEYS_PER_BLOCK = 8
# MAX_BLOCKS take 48 MB as rows. At MAX_KEYS the false positive rate is about 1/6; beyond that, filtering gains little.
MAX_BLOCKS = 1 << 20
MAX_KEYS = 64 * MAX_BLOCKS

# Maps each word's column name to the offset of the six hash bits that select its bit.
_WORDS = {f"_sieve_word_{i}": 6 * i for i in range(4)}


def _hash_input_type(data_type: DataType) -> str | None:
    if isinstance(data_type, IntegralType):
        return "BIGINT"
    return "STRING" if data_type == StringType() else None


def are_hash_compatible(left_type: DataType, right_type: DataType) -> bool:
    """Return whether equal values of the two types are guaranteed to hash identically with ``hash_sql``.

    This holds if both are integral types or both are strings with the default collation.
    """
    return _hash_input_type(left_type) is not None and _hash_input_type(
        left_type
    ) == _hash_input_type(right_type)


def hash_sql(frame: DataFrame, columns: Sequence[str]) -> str:
    """Build a SQL expression for the 64-bit hash of integral or default-collation string columns."""
    cast_exprs = (
        f"CAST({quoted(name)} AS {_hash_input_type(frame.schema[name].dataType)})"
        for name in columns
    )
    return f"xxhash64({', '.join(cast_exprs)})"


@dataclass(frozen=True)
class KeyPrefilter:
    """A key membership filter, applied as a broadcast join with ``entries`` on ``condition``.

    Each row matches at most one entry, and there are no false negatives.
    """

    entries: DataFrame
    condition: Column

    @classmethod
    def exact(cls, keys: DataFrame) -> KeyPrefilter:
        """Build a filter with no false positives. ``keys`` must be distinct and small enough to broadcast."""
        aliases = {f"_sieve_key_{i}": name for i, name in enumerate(keys.columns)}
        return cls(
            keys.toDF(*aliases),
            F.expr(
                " AND ".join(
                    f"{alias} = {quoted(name)}" for alias, name in aliases.items()
                )
            ),
        )

    @classmethod
    def of_bits(cls, keys: DataFrame, count: int) -> KeyPrefilter:
        """Build a Bloom filter for about ``count`` distinct ``keys``. The count only affects the false positive rate."""
        key_hash = hash_sql(keys, keys.columns)
        num_blocks = min(count // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
        block_id = f"shiftrightunsigned({key_hash}, {6 * len(_WORDS)}) % {num_blocks}"
        masks = {
            word: f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
            for word, offset in _WORDS.items()
        }
        word_aggs = (
            F.expr(f"bit_or({mask}) AS {word}") for word, mask in masks.items()
        )
        entries = materialize(
            keys.groupBy(F.expr(block_id).alias("_sieve_block")).agg(*word_aggs)
        )
        predicates = [
            f"_sieve_block = {block_id}",
            *(f"({word} & {mask}) <> 0" for word, mask in masks.items()),
        ]
        return cls(entries, F.expr(" AND ".join(predicates)))

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return the rows that pass the filter. Rows with the same key are either all kept or all dropped."""
        return rows.join(F.broadcast(self.entries), self.condition, "left_semi")

    def mark(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a flag column that is true for rows that pass the filter and null otherwise."""
        flags_df = F.broadcast(self.entries.withColumn(name, F.lit(True)))
        return rows.join(flags_df, self.condition, "left").drop(*self.entries.columns)


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the ``rows`` that match ``keys`` on all of its columns, plus typically a few false positives.

    No rows are dropped if there are more than ``MAX_KEYS`` keys or their types fail ``are_hash_compatible``. The keys
    are read twice.
    """
    if not all(
        are_hash_compatible(field.dataType, rows.schema[field.name].dataType)
        for field in keys.schema
    ):
        return rows
    num_keys = keys.selectExpr(
        f"approx_count_distinct({hash_sql(keys, keys.columns)})"
    ).first()[0]
    return (
        KeyPrefilter.of_bits(keys, num_keys).keep(rows)
        if num_keys <= MAX_KEYS
        else rows
    )
