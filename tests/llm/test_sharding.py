"""Test jump consistent hashing and slot assignment within shards."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from seekframe.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_move,
    write_shards,
)
from tests.llm.corpora import documents


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 16, 1000, 2**31 - 1])
def test_jump_hash_matches_uint64_reference(spark, shards):
    rng = random.Random(shards)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(300)),
    ]
    hashed_df = spark.createDataFrame([[key] for key in keys], "key long").select(
        "key", jump_hash(F.col("key"), shards)
    )
    assert dict(hashed_df.collect()) == {
        key: reference_jump_hash(key, shards) for key in keys
    }


def test_resharding_moves_proportional_share_to_new_shards_only(spark):
    moved_rows = find_rows_to_move(spark.range(20_000).toDF("doc_id"), 16, 20).collect()
    counts_by_shard = Counter(row.grown_shard for row in moved_rows)
    assert set(counts_by_shard) == {16, 17, 18, 19}
    assert all(900 < count < 1100 for count in counts_by_shard.values())


def test_slots_are_contiguous_and_ordered_by_key_under_skew(spark, many_partitions):
    ids = [7] * 400 + [None] * 5 + list(range(800))
    rows_by_shard = defaultdict(list)
    for row in (
        assign_shards(documents(spark, ["x"] * len(ids), ids), 3)
        .orderBy("slot")
        .collect()
    ):
        rows_by_shard[row.shard].append(row)
    assert sum(map(len, rows_by_shard.values())) == len(ids)
    for rows in rows_by_shard.values():
        keys = [-1 if row.doc_id is None else row.doc_id for row in rows]
        assert [row.slot for row in rows] == list(range(len(rows)))
        assert keys == sorted(keys)


def test_write_shards_partitions_output_by_shard(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, ["x"] * 40), 2)
    write_shards(sharded_df, str(tmp_path / "out"))
    assert sorted(path.name for path in (tmp_path / "out").glob("shard=*")) == [
        "shard=0",
        "shard=1",
    ]
    written_df = spark.read.parquet(str(tmp_path / "out")).select(sharded_df.columns)
    assert sorted(written_df.collect()) == sorted(sharded_df.collect())


def test_rejects_zero_shards():
    with pytest.raises(ValueError, match="positive"):
        jump_hash(None, 0)
