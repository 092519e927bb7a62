"""Shard assignment by jump consistent hashing, using only built-in DataFrame functions.

A row's shard depends only on its key and the number of shards, so no hash ring or lookup table is needed. When shards
are added, rows move only to the new shards, and only as many as are needed to keep the shards balanced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seekframe.llm.batches import temp_column_name
from seekframe.session import broadcast_if_small, materialize

# The multiplier of the 64-bit linear congruential generator in Lamping and Veach, "A Fast, Minimal Memory,
# Consistent Hash Algorithm" (2014).
MULTIPLIER = 2862933555777941757
# A key needs about ln(num_shards) jumps. Exceeding this limit has a probability below 1e-50 and raises an error.
MAX_JUMPS = 128
# monotonically_increasing_id stores the row number in this many low bits, and the partition id above them.
_ROW_BITS = 33
_LOW_BITS = 0xFFFFFFFF


def _lcg_step(high: Column, low: Column) -> tuple[Column, Column]:
    """Advance the generator by one step. The state is split into 32-bit halves so that no product overflows a long."""
    low_factor = (MULTIPLIER + 2**31) % 2**32 - 2**31
    high_factor = (MULTIPLIER - low_factor) >> 32
    low_product = low * low_factor + 1
    high_sum = (
        F.shiftright(low_product, 32)
        + (high * low_factor).bitwiseAND(_LOW_BITS)
        + low * high_factor
    )
    return high_sum.bitwiseAND(_LOW_BITS), low_product.bitwiseAND(_LOW_BITS)


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a 64-bit key to a shard in ``[0, num_shards)``. Matches the published algorithm bit for bit."""
    if not 0 < num_shards < 2**31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    def make_state(high: Column, low: Column, shard: Column, target: Column) -> Column:
        return F.struct(
            high.alias("high"),
            low.alias("low"),
            shard.alias("shard"),
            target.alias("target"),
        )

    def jump(state: Column, _: Column) -> Column:
        high, low = _lcg_step(state["high"], state["low"])
        target = (
            (state["target"] + 1) * (F.lit(float(2**31)) / (F.shiftright(high, 1) + 1))
        ).cast("long")
        return F.when(
            state["target"] < num_shards, make_state(high, low, state["target"], target)
        ).otherwise(state)

    def extract_shard(state: Column) -> Column:
        return F.when(
            state["target"] >= num_shards, state["shard"].cast("int")
        ).otherwise(F.raise_error("too many jumps"))

    zero = F.lit(0).cast("long")
    initial_state = make_state(
        F.shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_BITS), zero, zero
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(min(num_shards, MAX_JUMPS))),
        initial_state,
        jump,
        extract_shard,
    )


def shard_for_key(key: str, num_shards: int) -> Column:
    """Return the shard for a key column. Keys are hashed as strings, so 7 and "7" share a shard, as do all nulls."""
    return jump_hash(F.xxhash64(F.col(key).cast("string")), num_shards)


def assign_shards(
    rows: DataFrame, num_shards: int, key: str = "doc_id", ties: Sequence[str] = ()
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based row number within the shard.

    Slots are ordered by ``key``, nulls first, and then by the tie-breaker columns ``ties``. Rows that are equal in all
    of these get consecutive slots. Rows are range-partitioned, so a shard, or even a single key, can be sorted and
    numbered by many tasks in parallel.
    """
    row_id_col = temp_column_name()
    partition_col = temp_column_name()
    offset_col = temp_column_name()
    sort_cols = ["shard", key, *ties, row_id_col]
    # Materialized row ids are stable across task retries, and let range partitioning split a hot key.
    sharded_df = materialize(
        rows.withColumns(
            {
                "shard": shard_for_key(key, num_shards),
                row_id_col: F.monotonically_increasing_id(),
            }
        )
    )
    sorted_df = sharded_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    indexed_df = materialize(
        sorted_df.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    indexed_df = indexed_df.withColumn(
        partition_col, F.shiftright(row_id_col, _ROW_BITS)
    )

    counts_df = indexed_df.groupBy("shard", partition_col).agg(
        F.min(row_id_col).alias("first"), F.count("*").alias("rows")
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy("shard").orderBy(partition_col)
    ) - F.col("rows")
    offsets_df = counts_df.select(
        "shard", partition_col, (preceding_rows - F.col("first")).alias(offset_col)
    )
    max_offset_rows = num_shards + int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    joined_df = indexed_df.join(
        broadcast_if_small(offsets_df, max_offset_rows), ["shard", partition_col]
    )
    return joined_df.withColumn("slot", F.col(row_id_col) + F.col(offset_col)).drop(
        row_id_col, partition_col, offset_col
    )


def find_rows_to_move(
    rows: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding to ``new_num_shards``, with old ``shard`` and new ``grown_shard``."""
    sharded_df = rows.withColumns(
        {
            "shard": shard_for_key(key, num_shards),
            "grown_shard": shard_for_key(key, new_num_shards),
        }
    )
    return sharded_df.where(F.col("shard") != F.col("grown_shard"))


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the result of ``assign_shards`` as Parquet to a new directory, with one ``shard=N`` partition per shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
