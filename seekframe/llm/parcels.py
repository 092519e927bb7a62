"""Shuffle billions of small records as compressed packets instead of one row per record.

An n-gram or text fragment record is smaller than the per-row overhead of a shuffle. Each task therefore packs its
records into one ``(to, parcel)`` row per group, holding the destination and the packet, and Spark groups those as usual.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from seekframe.functions.arrays import mark_run_starts
from seekframe.llm.ragged import slice_bounds, stable_argsort
from seekframe.llm.words import mix_hashes

PARCELS = "to long, parcel binary"
# Approximate maximum number of packets per batch of records, which keeps packets large. More groups than this
# require a multi-stage shuffle: two stages for a million groups, three for a billion.
FAN_OUT = 1024
REGROUPED_BYTES = 32 << 20

Records = Mapping[str, np.ndarray]


def _split_byte_planes(column: np.ndarray) -> np.ndarray:
    """Split a column into byte planes (all first bytes, then all second bytes, ...), dropping trailing all-zero planes."""
    num_planes = (
        int(column.view(f"u{column.itemsize}").max(initial=0)).bit_length() + 7
    ) // 8
    return np.ascontiguousarray(
        np.moveaxis(column[..., None].view(np.uint8)[..., :num_planes], -1, 0)
    )


@dataclass(frozen=True)
class PacketFormat:
    """Packet encoding for records with the given numpy ``fields``. ``to`` is any integer id of one of ``groups`` groups.

    Fields listed in ``ascending`` are delta-encoded, which takes very little space if they are mostly sorted.
    """

    fields: Sequence[tuple]
    ascending: Sequence[str]
    groups: int

    def pack(self, records: Records, step: int = 1) -> pa.RecordBatch:
        """Serialize records into packet rows. Pass a DataFrame of these rows to ``per_group`` or ``routed``."""
        destinations = records["to"].astype(np.int64)
        if FAN_OUT**step < self.groups:
            destinations = (
                mix_hashes(destinations.view(np.uint64)) % np.uint64(FAN_OUT**step)
            ).astype(np.int64)
        order = stable_argsort(destinations)
        dtype = np.dtype(list(self.fields))
        starts = np.flatnonzero(mark_run_starts(destinations[order]))
        headers = np.zeros(len(starts), self._header)
        planes = []
        headers["count"] = np.diff(starts, append=len(order))
        for field_index, name in enumerate(dtype.names):
            column = records[name].astype(dtype[name].base, copy=False)[order]
            if name in self.ascending:
                headers["first"][:, self.ascending.index(name)] = column[starts]
                column[1:] = np.diff(column)
                column[starts] = 0
            column_planes = _split_byte_planes(column)
            headers["planes"][:, field_index] = len(column_planes)
            planes.extend(column_planes)
        compressor = zstandard.ZstdCompressor(level=1)

        def encode_packet(header: np.void, start: int) -> bytes:
            # Flush each plane as a separate zstd block so that it gets its own entropy coding.
            parts = [plane[start : start + header["count"]] for plane in planes]
            stream = compressor.compressobj(size=sum(part.size for part in parts))
            blocks = [
                stream.compress(part) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
                for part in parts
            ]
            return b"".join([header.tobytes(), *blocks, stream.flush()])

        return pa.record_batch(
            {
                "to": destinations[order[starts]],
                "parcel": pa.array(map(encode_packet, headers, starts), pa.binary()),
            }
        )

    @property
    def _header(self) -> np.dtype:
        """Packet header dtype: the record count, the plane count per field, and each delta-encoded field's base value."""
        planes_shape = (len(self.fields),)
        bases_shape = (len(self.ascending),)
        return np.dtype(
            [
                ("count", "i4"),
                ("planes", "u1", planes_shape),
                ("first", "i8", bases_shape),
            ]
        )

    def _headers(self, parcels: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return np.frombuffer(
            b"".join(pc.binary_slice(parcels, 0, self._header.itemsize).to_pylist()),
            self._header,
        )

    def unpack(self, parcels: pa.Array | pa.ChunkedArray) -> Records:
        """Deserialize packets into records. Records with the same sender and group stay contiguous and in order."""
        dtype = np.dtype(list(self.fields))
        headers = self._headers(parcels)
        records = {
            name: np.zeros(headers["count"].sum(), dtype[name]) for name in dtype.names
        }
        decompress = zstandard.ZstdDecompressor().decompress
        offset = 0
        for packet, (count, plane_counts, bases) in zip(
            parcels.to_pylist(), headers.tolist(), strict=True
        ):
            data = np.frombuffer(
                decompress(memoryview(packet)[headers.itemsize :]), np.uint8
            )
            for name, num_planes in zip(dtype.names, plane_counts, strict=True):
                column = records[name][offset : offset + count]
                for plane in (
                    column.view(np.uint8).reshape(-1, column.itemsize).T[:num_planes]
                ):
                    plane[:], data = data[: len(plane)], data[len(plane) :]
                if name in self.ascending:
                    base = bases.astype(column.dtype)[self.ascending.index(name)]
                    column[:] = base + (
                        np.cumsum(column, dtype=column.dtype) if num_planes else 0
                    )
            offset += count
        return records

    def routed(self, packets: DataFrame) -> DataFrame:
        """Shuffle and repack rows from ``pack`` until ``to`` is the final group. A no-op for up to ``FAN_OUT`` groups."""
        step = 1
        while FAN_OUT**step < self.groups:
            step += 1
            shuffled = packets.hint("rebalance", "to").sortWithinPartitions("to")
            packets = shuffled.mapInArrow(partial(self._regroup, step), PARCELS)
        return packets

    def per_group(
        self, packets: DataFrame, func: Callable[[Records], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to all records of each group. Groups are numbered from 0 and assigned to tasks round-robin."""
        num_tasks = max(
            1,
            min(
                self.groups,
                int(packets.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            ),
        )
        partitioned = (
            self.routed(packets)
            .selectExpr("*", f"int(`to` % {num_tasks}) AS task")
            .repartitionById(num_tasks, "task")
        )
        return partitioned.groupBy("task", "to").applyInArrow(
            lambda table: func(self.unpack(table["parcel"])), schema
        )

    def _regroup(
        self, step: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = self._headers(batch["parcel"])["count"] * np.int64(
                np.dtype(list(self.fields)).itemsize
            )
            for start, end in slice_bounds(sizes, REGROUPED_BYTES):
                yield self.pack(self.unpack(batch["parcel"][start:end]), step)
