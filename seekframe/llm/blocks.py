"""Store a corpus as blocks of a few megabytes, and compute corpus-wide counts of the keys in each block.

Each block sends its distinct keys and local counts to range-partitioned shards, and receives the totals back. A key
costs one record per block regardless of its frequency, and no machine has to hold the full key table. Hot keys that
would still overload a shard (*widespread* keys) are detected by sampling blocks, and are partitioned by sender instead.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from seekframe.functions.arrays import mark_run_starts
from seekframe.llm.batches import (
    Columns,
    to_arrow_struct,
    release_memory,
    store,
    temp_column_name,
    with_struct_fields,
)
from seekframe.llm.parcels import PARCELS, PacketFormat, Records
from seekframe.llm.ragged import Ragged, slice_bounds
from seekframe.llm.words import mix_hashes
from seekframe.session import repartition_if_small

BLOCK_BYTES = 4 << 20
# Per-row overhead that counts toward the block size, in addition to the text.
_ROW_BYTES = 16

# A key in more than MAX_ASKERS blocks is considered hot. At that threshold, it is expected in _SIGHTINGS sampled blocks.
MAX_ASKERS = 1 << 18
_SIGHTINGS = 16
# Maximum number of hot keys to broadcast, at eight bytes each.
MAX_WIDESPREAD_KEYS = 1 << 20
# Sentinel returned to a block in place of a hot key's total.
COUNTLESS = np.iinfo(np.int64).max

# A block's 64-bit keys in ascending order, and their counts within the block.
KeyCounts = tuple[np.ndarray, np.ndarray]


def _pack_block(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(parts).combine_chunks()
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    text_bytes = len(Ragged.of_bytes(table["text"]).values)
    return pa.record_batch(
        {"rows": [sink.getvalue().to_pybytes()], "text_bytes": [text_bytes]}
    )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, buffered_bytes = [], 0
    for batch in batches:
        row_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
        for start, end in slice_bounds(row_sizes, BLOCK_BYTES // 16):
            parts.append(batch[start:end])
            buffered_bytes += row_sizes[start:end].sum()
            if buffered_bytes >= BLOCK_BYTES:
                yield _pack_block(parts)
                parts, buffered_bytes = [], 0
    if parts:
        yield _pack_block(parts)


@dataclass(frozen=True)
class Block:
    """A batch of complete corpus rows. ``number`` is the block ID used to route responses."""

    number: int
    rows: pa.Table

    @property
    def texts(self) -> Ragged:
        """The text column as bytes."""
        return Ragged.of_bytes(self.rows["text"])


@dataclass(frozen=True)
class BlockResponses:
    """Materialized response packets, keyed by destination block."""

    parcels: DataFrame
    format: PacketFormat


class BlockStore:
    """The rows of ``docs``, split into blocks as they are read and materialized once in the shared folder."""

    def __init__(self, docs: DataFrame):
        self._names = docs.columns
        # PySpark cannot pass a column with a name such as "a.b" to a Python function.
        docs = docs.toDF(
            *(
                name if name.isidentifier() else temp_column_name()
                for name in self._names
            )
        )
        docs = docs.withColumn("text", F.col("text").cast("string"))
        packed_df = docs.mapInArrow(_pack_blocks, "rows binary, text_bytes long")
        self._schema = docs.schema
        self._stored = store(
            packed_df.withColumn("to", F.monotonically_increasing_id())
        )
        count, text_bytes = self._stored.agg(F.count("*"), F.sum("text_bytes")).first()
        self.count = count
        self.text_bytes = text_bytes or 0

    def some(self, count: int) -> BlockStore:
        """Sample up to ``count`` blocks from across the corpus. The sample keeps the full corpus's statistics."""
        sampled_ids = self._stored.select("to").orderBy(F.xxhash64("to")).take(count)
        sample = copy.copy(self)
        sample._stored = self._stored.where(
            F.col("to").isin([block_id for (block_id,) in sampled_ids])
        )
        return sample

    def map(
        self,
        func: Callable[..., Iterable[pa.RecordBatch]],
        schema: str | StructType,
        *responses: BlockResponses,
    ) -> DataFrame:
        """Apply ``func`` to each block, along with that block's records from each of ``responses``."""
        formats = [response.format for response in responses]

        def process_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, rows, *packet_lists in zip(*batch.columns, strict=True):
                    block = Block(
                        block_id.as_py(),
                        pa.ipc.open_stream(rows.as_buffer()).read_all(),
                    )
                    yield from func(
                        block,
                        *map(
                            PacketFormat.unpack,
                            formats,
                            (lst.values for lst in packet_lists),
                        ),
                    )
            release_memory()

        def join_response(df: DataFrame, response: BlockResponses) -> DataFrame:
            packets_col = temp_column_name()
            packets_df = response.parcels.groupBy("to").agg(
                F.collect_list("parcel").alias(packets_col)
            )
            joined_df = df.join(packets_df.hint("merge"), "to", "left")
            return joined_df.withColumn(packets_col, F.coalesce(packets_col, F.array()))

        df = self._stored.select("to", "rows")
        return (
            reduce(join_response, responses, df)
            if responses
            else repartition_if_small(df)
        ).mapInArrow(process_blocks, schema)

    def with_columns(
        self, func: Callable[..., Columns], schema: str, *responses: BlockResponses
    ) -> DataFrame:
        """Return the corpus rows with the columns that ``func`` computes from each block and its records."""
        temp_col = temp_column_name()
        added_schema = StructType.fromDDL(schema)
        arrow_type = to_arrow_type(added_schema)

        def append_columns(block: Block, *records: Records) -> list[pa.RecordBatch]:
            return block.rows.append_column(
                temp_col, to_arrow_struct(func(block, *records), arrow_type)
            ).to_batches()

        result_df = self.map(
            append_columns,
            StructType([*self._schema]).add(temp_col, added_schema),
            *responses,
        )
        return with_struct_fields(
            result_df.toDF(*self._names, temp_col), F.col(temp_col)
        ).drop(temp_col)

    def count_keys(
        self,
        keys_of: Callable[[Block], KeyCounts],
        summarize: Callable[[np.ndarray, np.ndarray], dict[str, int]],
    ) -> tuple[BlockResponses, dict[str, int]]:
        """Sum the per-block counts by key. The high bits of the keys must be uniformly distributed.

        Returns the responses for ``decode_totals``, and the statistics from ``summarize`` summed over all shards.
        ``summarize`` receives a shard's hot-key mask and per-key totals. A hot key's total is split across many shards.
        """
        fields = [
            ("to", "i4"),
            ("sender", "i8"),
            ("slot", "i4"),
            ("dealt", "u1"),
            ("key", "u8"),
            ("count", "i4"),
        ]
        request_fmt = PacketFormat(fields, ["to", "sender", "slot", "key"], self.count)
        response_fmt = PacketFormat(
            [("to", "i8"), ("slot", "i4"), ("total", "i8")], ["to", "slot"], self.count
        )

        empty_stats = summarize(*np.zeros((2, 0), np.int64))
        schema = ", ".join([PARCELS, *(f"{name} long" for name in empty_stats)])
        hot_keys = self._stored.sparkSession.sparkContext.broadcast(
            self._widespread(keys_of)
        )
        requests = self.map(
            partial(_build_count_requests, request_fmt, keys_of, hot_keys), PARCELS
        )
        responses = store(
            request_fmt.per_group(
                requests,
                partial(_aggregate_shard_counts, response_fmt, summarize),
                schema,
            )
        )
        sum_exprs = [
            F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in empty_stats
        ]
        stats = responses.agg(*sum_exprs).first().asDict() if sum_exprs else {}
        return (
            BlockResponses(
                response_fmt.routed(responses.select("to", "parcel")), response_fmt
            ),
            stats,
        )

    def _widespread(self, keys_of: Callable[[Block], KeyCounts]) -> np.ndarray:
        """Sample blocks to find keys that may be in over ``MAX_ASKERS`` of them. Each is guaranteed to be in several."""
        if self.count <= MAX_ASKERS:
            return np.empty(0, np.uint64)
        sample = self.some(math.ceil(self.count * _SIGHTINGS / MAX_ASKERS))
        keys_df = sample.map(
            lambda block: [pa.record_batch({"key": keys_of(block)[0].view(np.int64)})],
            "key long",
        )
        frequent_df = (
            keys_df.groupBy("key").count().where(f"count >= {_SIGHTINGS // 2}")
        )
        top_keys_df = frequent_df.orderBy(F.desc("count"), "key").limit(
            MAX_WIDESPREAD_KEYS
        )
        return top_keys_df.select("key").toArrow()["key"].to_numpy().view(np.uint64)


def _build_count_requests(
    asking: PacketFormat,
    keys_of: Callable[[Block], KeyCounts],
    widespread: Broadcast,
    block: Block,
) -> list[pa.RecordBatch]:
    keys, counts = keys_of(block)
    is_hot = np.isin(keys, widespread.value, assume_unique=True)
    partition_keys = np.where(
        is_hot, mix_hashes(np.array([block.number], np.uint64)), keys
    )
    records = {
        "to": (partition_keys >> 32) * np.uint64(asking.groups) >> 32,
        "sender": np.broadcast_to(block.number, len(keys)),
        "slot": np.arange(len(keys), dtype=np.int32),
        "dealt": is_hot,
        "key": keys,
        "count": counts,
    }
    return [asking.pack(records)]


def _aggregate_shard_counts(
    answering: PacketFormat, summarize: Callable[..., dict[str, int]], asked: Records
) -> pa.Table:
    """Sum one shard's counts by key and return the response packets. The first row also holds the shard's stats."""
    order = np.argsort(asked["key"])
    run_starts = np.flatnonzero(mark_run_starts(asked["key"][order]))
    totals = np.add.reduceat(asked["count"][order], run_starts, dtype=np.int64)
    is_hot = asked["dealt"][order[run_starts]] > 0
    stats = summarize(is_hot, totals)
    record_totals = np.empty(len(order), np.int64)
    run_lengths = np.diff(run_starts, append=len(order))
    record_totals[order] = np.repeat(np.where(is_hot, COUNTLESS, totals), run_lengths)
    records = {"to": asked["sender"], "slot": asked["slot"], "total": record_totals}
    packets = pa.table(answering.pack(records))
    for name, value in stats.items():
        packets = packets.append_column(
            name, pa.array([int(value)] + [0] * (len(packets) - 1), pa.int64())
        )
    return packets


def decode_totals(responses: Records) -> np.ndarray:
    """Return the corpus-wide totals of a block's keys in request order, with ``COUNTLESS`` for hot keys."""
    totals = np.empty(len(responses["slot"]), np.int64)
    totals[responses["slot"]] = responses["total"]
    return totals
