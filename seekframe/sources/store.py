"""Versioned row storage on plain Parquet.

A write never modifies existing files. It adds one folder, a *segment*, with a change record for
each inserted, updated or deleted row, and then commits the new segment list. Write cost therefore
scales with the size of the change, not of the table. Reads are merge-on-read: a scan of the listed
segments, anti-joined with later update and delete records.
"""

from __future__ import annotations

import json
import time
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from itertools import groupby
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from seekframe.columns import (
    CHANGE,
    DELETED,
    INSERTED,
    ROW_ID,
    UPDATED,
    VERSION,
    sql_in_list,
    sql_literal,
    quoted,
)
from seekframe.errors import (
    ChangedFileError,
    DuplicateKeyError,
    NotFoundError,
    SchemaError,
)
from seekframe.session import broadcast_if_small
from seekframe.sources.commit_log import CommitLog
from seekframe.sources.files import Files, allocate_path, read_files
from seekframe.sources.row_ids import find_free_row_ids, assign_row_ids
from seekframe.sources.row_ranges import PAGE_ROWS, FileRowIdStats, plan_reads
from seekframe.sources.schema import KEY_TYPES, schema_cast_exprs
from seekframe.sources.snapshot import Batch, Segment, Snapshot

DATA_FOLDER = "data"
INDEX_FOLDER = "indexes"
FILE = "_file"
BATCH = "_batch"
_FILE_COLUMN = f"_metadata.file_path AS {FILE}"
# Segments of at least this size store per-file row id ranges. Smaller ones are cheaper to scan than to prune.
RANGED_SEGMENT_BYTES = 32 * 1024 * 1024
# False positive probability of the per-row-group Bloom filters on key columns.
KEY_FALSE_ALARMS = 1e-6
# Generated row ids start this far above adopted ones, leaving room for the ids of files adopted later.
ADOPTED_ID_ROOM = 2**48


@dataclass(frozen=True)
class WriteResult:
    """The row counts of a write and the resulting table version."""

    version: int
    inserted: int = 0
    updated: int = 0
    deleted: int = 0


class RowStore:
    """Reads and writes the versioned table stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.files = Files(spark, folder)
        self.commits = CommitLog(self.files, self.path("_commits"))
        self._retention = CommitLog(self.files, self.path("_retention"))
        self._notes: dict[str, Any] = {}

    def create(
        self, schema: StructType, adopt: str | None = None, keys: Sequence[str] = ()
    ) -> None:
        """Commit the initial version, either empty or referencing the existing Parquet data at ``adopt``."""
        reserved = [
            name for name in schema.names if name in (VERSION, CHANGE, FILE, BATCH)
        ]
        if reserved:
            raise SchemaError(f"these column names are the library's own: {reserved}")
        if not all(
            name in schema.names and isinstance(schema[name].dataType, KEY_TYPES)
            for name in keys
        ):
            raise SchemaError(
                f"keys must be columns of text or whole numbers, not {list(keys)}"
            )
        snapshot = Snapshot(schema.jsonValue(), keys=list(keys))
        if adopt is not None:
            snapshot, sizes = self.take_new_files(snapshot, adopt)
            segments = [self._describe(adopt, 1, sizes)] if sizes else []
            snapshot = replace(snapshot, segments=segments, next_row_id=None)
        self.commit(snapshot, "create")

    def take_new_files(
        self, base: Snapshot, path: str
    ) -> tuple[Snapshot, dict[str, int]]:
        """Discover the files at ``path`` that the table has not ingested yet.

        Returns an updated ``base`` that permanently marks them as ingested once committed, and their sizes by name.
        """
        known = self._taken(base, path)
        listed = self.files.data_files(path)
        changed = [
            name
            for name, (size, _) in known.items()
            if name in listed and listed[name].bytes != size
        ]
        if changed:
            raise ChangedFileError(
                f"{path}{changed[0]} has changed since it was taken in; new rows need new files"
            )
        sizes = {name: file.bytes for name, file in listed.items() if name not in known}
        if not sizes:
            return base, sizes
        listing = self._write_note(
            "listing-",
            known | {name: [size, base.version + 1] for name, size in sizes.items()},
        )
        return (
            replace(base, listings=base.listings | {self.files.address(path): listing}),
            sizes,
        )

    def adopt(self, base: Snapshot, path: str) -> WriteResult:
        """Commit the new files at ``path`` as a segment in place, without copying them."""
        base, sizes = self.take_new_files(base, path)
        if not sizes:
            return WriteResult(base.version)
        segment = self._describe(path, base.version + 1, sizes)
        agg_exprs = (
            "count(*) AS rows",
            f"coalesce(max({ROW_ID}), -1) AS greatest",
            f"min({ROW_ID}) AS least_new",
        )
        metrics = self.records(base, [segment]).selectExpr(*agg_exprs).first().asDict()
        metrics["greatest"] += ADOPTED_ID_ROOM
        base = self._claim_row_ids(
            replace(base, next_row_id=self.next_row_id(base)), [segment], metrics
        )
        return WriteResult(
            self.commit(base, "adopt", segments=[*base.segments, segment]).version,
            metrics["rows"],
        )

    def _taken(self, snapshot: Snapshot, path: str) -> dict[str, list[int]]:
        """Map the name of each file ingested from ``path`` to its size and the version that ingested it."""
        listing = snapshot.listings.get(self.files.address(path))
        return self._note(listing) if listing else {}

    def _write_note(self, prefix: str, content: Any) -> str:
        """Write per-file metadata to a JSON sidecar file, so that it is not repeated in every commit."""
        name = self.new_folder(DATA_FOLDER, prefix)
        self.files.publish(self.path(name), json.dumps(content).encode())
        return name

    def _note(self, name: str) -> Any:
        if name not in self._notes:
            self._notes[name] = json.loads(self.files.read(self.path(name)))
        return self._notes[name]

    def file_sizes(self, snapshot: Snapshot, segment: Segment) -> dict[str, int]:
        """Return the sizes of a segment's live files, keyed by path suffix after its ``location``."""
        if segment.adopted:
            ingested = self._taken(snapshot, segment.folder).items()
            sizes = {
                name: size
                for name, (size, version) in ingested
                if version == segment.version
            }
        else:
            sizes = {
                name: file.bytes
                for name, file in self.files.data_files(self.location(segment)).items()
            }
        sizes = {name: sizes[name] for name in sorted(sizes.keys() - segment.dropped)}
        if len(sizes) != segment.files:
            raise NotFoundError(
                f"{self.location(segment)} should hold {segment.files} files, not {len(sizes)}"
            )
        return sizes

    def path(self, folder: str) -> str:
        """Return the full path of a folder given relative to the table root."""
        return f"{self.folder}/{folder}"

    def location(self, segment: Segment) -> str:
        """Return the full path of a segment."""
        return segment.folder if segment.adopted else self.path(segment.folder)

    def new_folder(self, parent: str, prefix: str, children: Sequence[str] = ()) -> str:
        """Allocate an output folder and return its path relative to the table root."""
        return allocate_path(self.path(parent), prefix, children).removeprefix(
            self.path("")
        )

    def versions(self) -> list[int]:
        """Return the unexpired versions, oldest first."""
        oldest = self._retention.read(self._retention.latest()).get("oldest", 0)
        return [version for version in self.commits.versions() if version >= oldest]

    def expire_before(self, oldest: int) -> None:
        """Make all versions before ``oldest`` unreadable."""
        self._retention.append(self._retention.latest(), {"oldest": oldest})

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Load the latest snapshot, or that of an earlier, unexpired ``version``."""
        if version is not None and version not in self.versions():
            raise NotFoundError(f"{self.folder} has no version {version}")
        state = self.commits.read(version or self.commits.latest())
        if not state:
            raise NotFoundError(f"there is no table at {self.folder}")
        return Snapshot.from_json(state)

    def commit(self, base: Snapshot, operation: str, **updates: Any) -> Snapshot:
        """Commit the next version after ``base``, with ``updates`` applied to its fields."""
        snapshot = replace(
            base,
            version=base.version + 1,
            committed_at=time.time(),
            operation=operation,
            **updates,
        )
        self.commits.append(base.version, asdict(snapshot))
        return snapshot

    def records(self, snapshot: Snapshot, segments: Sequence[Segment]) -> DataFrame:
        """Read all records in ``segments``, including superseded ones, with their change type, version and file."""
        managed = [segment for segment in segments if not segment.adopted]
        scans = [
            self._records_in(snapshot, seg, self.file_sizes(snapshot, seg))
            for seg in segments
            if seg.adopted
        ]
        if managed or not scans:
            managed_df = self.spark.read.schema(_record_schema(snapshot)).parquet(
                *map(self.location, managed)
            )
            records = managed_df.selectExpr("*", _FILE_COLUMN)
            dropped = []
            for segment in filter(lambda segment: segment.dropped, managed):
                folder = self.files.address(self.location(segment))
                dropped += [folder + name for name in segment.dropped]
            scans.append(records.where(~is_file_in(dropped)) if dropped else records)
        return reduce(DataFrame.union, scans)

    def _records_in(
        self, snapshot: Snapshot, segment: Segment, names: Collection[str]
    ) -> DataFrame:
        """Read the records in the named files of a segment, without accessing other files in its folder."""
        schema = snapshot.row_schema if segment.adopted else _record_schema(snapshot)
        metadata_exprs = (
            [f"'{INSERTED}' AS {CHANGE}", f"{segment.version}L AS {VERSION}"]
            if segment.adopted
            else []
        )
        df = read_files(self.spark.read.schema(schema), self.location(segment), names)
        return df.selectExpr(*map(quoted, schema.names), *metadata_exprs, _FILE_COLUMN)

    def retirements(
        self, snapshot: Snapshot, segments: Sequence[Segment]
    ) -> DataFrame | None:
        """Return the row id and version of each update and delete in ``segments``, or ``None`` if there are none."""
        deltas = [segment for segment in segments if segment.retires]
        if not deltas:
            return None
        records = self.records(snapshot, deltas).where(f"{CHANGE} <> '{INSERTED}'")
        return broadcast_if_small(
            records.selectExpr(ROW_ID, VERSION),
            sum(segment.retires for segment in deltas),
        )

    def live_records(
        self, snapshot: Snapshot, segments: Sequence[Segment] | None = None
    ) -> DataFrame:
        """Return the current record of each row in ``segments``, which defaults to the whole table."""
        segments = snapshot.segments if segments is None else segments
        return self._against_retirements(
            snapshot, segments, self.records(snapshot, segments), "left_anti"
        )

    def outdated_records(self, snapshot: Snapshot) -> DataFrame:
        """Return the records superseded by a later update or delete."""
        records = self.records(snapshot, snapshot.segments)
        return self._against_retirements(
            snapshot, snapshot.segments, records, "left_semi"
        )

    def _against_retirements(
        self,
        snapshot: Snapshot,
        segments: Sequence[Segment],
        records: DataFrame,
        join_type: str,
    ) -> DataFrame:
        records = records.where(f"{CHANGE} <> '{DELETED}'")
        oldest = min(
            (segment.version for segment in segments), default=snapshot.version
        )
        retired_df = self.retirements(
            snapshot,
            [segment for segment in snapshot.segments if segment.version > oldest],
        )
        if retired_df is None:
            return records if join_type == "left_anti" else records.limit(0)
        is_superseded = F.expr(f"{ROW_ID} = _retired_id AND {VERSION} < _retired_at")
        return records.join(
            retired_df.toDF("_retired_id", "_retired_at"), is_superseded, join_type
        )

    def rows(self, snapshot: Snapshot) -> DataFrame:
        """Return the table's live rows without the change, version and file columns."""
        return self.live_records(snapshot).drop(CHANGE, VERSION, FILE)

    def rows_near(self, snapshot: Snapshot, row_ids: DataFrame | None) -> DataFrame:
        """Return a superset of the rows with these ``row_ids``, reading only the matching pages of large segments.

        The caller must have checked that the ids are few enough to broadcast. Pass ``None`` to read all rows.
        """
        if row_ids is None or not snapshot.is_large:
            return self.rows(snapshot)
        files, file_stats = [], []
        for segment in filter(lambda segment: segment.id_ranges, snapshot.segments):
            stats_by_name = self._note(segment.id_ranges)
            for name in sorted(stats_by_name.keys() - segment.dropped):
                files.append((segment, name))
                file_stats.append(FileRowIdStats(*stats_by_name[name]))
        scans = [
            self.records(
                snapshot,
                [segment for segment in snapshot.segments if not segment.id_ranges],
            )
        ]
        for read in plan_reads(
            file_stats,
            np.unique(row_ids.select(ROW_ID).dropna().toArrow()[0]).astype(np.int64),
        ):
            by_segment = groupby(
                (files[index] for index in sorted(read.files)), lambda file: file[0]
            )
            dfs = [
                self._records_in(snapshot, segment, [name for _, name in group])
                for segment, group in by_segment
            ]
            scans.append(read.narrow(reduce(DataFrame.union, dfs)))
        records = reduce(DataFrame.union, scans)
        return self._against_retirements(
            snapshot, snapshot.segments, records, "left_anti"
        ).drop(CHANGE, VERSION, FILE)

    def rows_written_after(self, snapshot: Snapshot, version: int) -> DataFrame | None:
        """Return the rows inserted or updated after ``version``, scanning only the newer segments."""
        newer = [segment for segment in snapshot.segments if segment.version > version]
        if not newer:
            return None
        return (
            self.live_records(snapshot, newer)
            .where(f"{VERSION} > {version}")
            .drop(CHANGE, VERSION, FILE)
        )

    def row_ids_retired_after(
        self, snapshot: Snapshot, version: int
    ) -> DataFrame | None:
        """Return the ids of the rows updated or deleted after ``version``. The result may contain duplicates."""
        newer = [
            segment
            for segment in snapshot.segments + snapshot.retired
            if segment.version > version
        ]
        retired_df = self.retirements(snapshot, newer)
        return (
            None
            if retired_df is None
            else retired_df.where(f"{VERSION} > {version}").drop(VERSION)
        )

    def next_row_id(self, snapshot: Snapshot) -> int:
        """Return the next id above all ids ever used. Adopted data is scanned for its maximum on the first write."""
        if snapshot.next_row_id is not None:
            return snapshot.next_row_id
        max_row_id = (
            self.records(snapshot, snapshot.segments)
            .selectExpr(f"coalesce(max({ROW_ID}), 0)")
            .first()[0]
        )
        return max_row_id + ADOPTED_ID_ROOM

    def write_segment(
        self,
        records: DataFrame,
        version: int,
        retires: int = 0,
        keys: Sequence[str] = (),
    ) -> Segment:
        """Write records to a new segment folder, which is invisible to readers until a commit references it."""
        folder = self.new_folder(DATA_FOLDER, "segment-")
        _create_writer(records.sortWithinPartitions(ROW_ID), keys).parquet(
            self.path(folder)
        )
        return replace(self._describe(folder, version), retires=retires)

    def _describe(
        self, folder: str, version: int, adopted: Mapping[str, int] | None = None
    ) -> Segment:
        """Build segment metadata for a new folder or ``adopted`` files. Large segments get per-file row id ranges."""
        path = folder if adopted else self.path(folder)
        sizes = adopted or {
            name: file.bytes for name, file in self.files.claim(path).items()
        }
        segment = Segment(
            folder, version, len(sizes), sum(sizes.values()), adopted=bool(adopted)
        )
        if not segment.files or segment.bytes < RANGED_SEGMENT_BYTES:
            return segment
        name_col = F.expr(
            f"substring(_metadata.file_path, {len(self.files.address(path)) + 1}) AS name"
        )
        ids_df = read_files(
            self.spark.read.schema(f"{ROW_ID} long"), path, sizes
        ).select(name_col, ROW_ID)
        file_stats = (
            ids_df.groupBy("name")
            .agg(F.min(ROW_ID), F.max(ROW_ID), F.count("*"))
            .collect()
        )
        return replace(
            segment,
            id_ranges=self._write_note(
                "ranges-", {name: stats for name, *stats in file_stats}
            ),
        )

    def apply(
        self,
        base: Snapshot,
        changes: DataFrame,
        operation: str,
        batch: Batch | None = None,
        overwrite: bool = False,
    ) -> WriteResult:
        """Write change records and commit them atomically.

        ``changes`` has the table's columns and ``_change``. Records without a row id are assigned one,
        which is stable because it is persisted with them. ``overwrite`` discards all existing
        rows and their indexes.
        """
        base, version = (
            replace(base, next_row_id=self.next_row_id(base)),
            base.version + 1,
        )
        typed_df = changes.selectExpr(
            *schema_cast_exprs(base.row_schema), CHANGE, f"{version}L AS {VERSION}"
        )
        records, metrics = self._numbered(typed_df, base)
        segment = self.write_segment(records, version, keys=base.keys)
        result = WriteResult(
            version,
            *(metrics.get[change_type] for change_type in (INSERTED, UPDATED, DELETED)),
        )

        if overwrite:
            base = replace(base, segments=[], retired=[], indexes={})
        if batch is not None:
            base = replace(base, progress=base.progress | {batch.writer: batch.number})
        if result == WriteResult(version):
            self.files.release(self.path(segment.folder))
            self.commit(base, operation)
        else:
            segment = replace(segment, retires=result.updated + result.deleted)
            self.commit(
                self._claim_row_ids(base, [segment], metrics.get),
                operation,
                segments=[*base.segments, segment],
            )
        return result

    def append_batches(
        self, base: Snapshot, inserts: DataFrame, writer: str, batch_ids: Sequence[int]
    ) -> None:
        """Write one segment per ``_batch`` id in a single job, then commit each segment as its own version."""
        base = replace(base, next_row_id=self.next_row_id(base))
        children = [f"{BATCH}={batch_id}" for batch_id in batch_ids]
        parent = self.new_folder(DATA_FOLDER, "segments-", children)
        version_col = F.expr(
            f"{base.version} + array_position(array({', '.join(map(str, batch_ids))}), {BATCH})"
        )
        records, metrics = self._numbered(
            inserts.withColumn(VERSION, version_col), base
        )
        _create_writer(
            records.sortWithinPartitions(BATCH, ROW_ID), base.keys
        ).partitionBy(BATCH).parquet(self.path(parent))

        folders = enumerate(
            (f"{parent}/{child}" for child in children), base.version + 1
        )
        segments = [self._describe(folder, version) for version, folder in folders]
        base = self._claim_row_ids(base, segments, metrics.get)
        for batch_id, segment in zip(batch_ids, segments):
            progress = base.progress | {writer: batch_id}
            base = self.commit(
                base, "append", segments=[*base.segments, segment], progress=progress
            )

    def _numbered(
        self, records: DataFrame, base: Snapshot
    ) -> tuple[DataFrame, Observation]:
        """Assign missing row ids, and return the records with an ``Observation`` that collects write metrics."""
        free_ids = find_free_row_ids(
            base.next_row_id, lambda: self.records(base, base.segments)
        )
        metrics = Observation()
        agg_exprs = [
            f"count_if({CHANGE} = '{kind}') AS {kind}"
            for kind in (INSERTED, UPDATED, DELETED)
        ]
        agg_exprs += [
            f"max({ROW_ID}) AS greatest",
            f"min(if({CHANGE} = '{INSERTED}', {ROW_ID}, NULL)) AS least_new",
        ]
        return (
            assign_row_ids(records, free_ids).observe(metrics, *map(F.expr, agg_exprs)),
            metrics,
        )

    def _claim_row_ids(
        self, base: Snapshot, written: Sequence[Segment], metrics: Mapping[str, int]
    ) -> Snapshot:
        """Advance ``next_row_id`` past the ids just written, raising if an inserted row has an id already in use."""
        if (
            base.segments
            and metrics["least_new"] is not None
            and metrics["least_new"] < base.next_row_id
        ):
            inserted_ids = (
                self.records(base, written)
                .where(f"{CHANGE} = '{INSERTED}'")
                .select(ROW_ID)
            )
            duplicate = (
                self.rows(base)
                .select(ROW_ID)
                .join(inserted_ids, ROW_ID, "left_semi")
                .first()
            )
            if duplicate is not None:
                raise DuplicateKeyError(
                    f"row id {duplicate[0]} is in use; leave out {ROW_ID} to get new ones"
                )
        return replace(base, next_row_id=max(base.next_row_id, metrics["greatest"] + 1))


def is_file_in(file_uris: Sequence[str], column: str = FILE) -> Column:
    """Build a predicate that ``column`` is one of ``file_uris``. As a scan filter, it prunes all other files."""
    return F.expr(
        sql_in_list(
            column, [sql_literal(uri.encode(), StringType()) for uri in file_uris]
        )
    )


def _record_schema(snapshot: Snapshot) -> StructType:
    return StructType(
        [
            *snapshot.row_schema,
            StructField(CHANGE, StringType()),
            StructField(VERSION, LongType()),
        ]
    )


def _create_writer(records: DataFrame, keys: Sequence[str]) -> DataFrameWriter:
    """Create a writer with small pages and Bloom filters on ``keys``. The commit replaces the ``_SUCCESS`` marker."""
    options = {
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
        "parquet.page.row.count.limit": PAGE_ROWS,
    }
    bloom = {"adaptive.enabled": True, "max.bytes": 4 * 1024 * 1024}
    for name in keys:
        bloom |= {
            f"enabled#{name}": True,
            f"fpp#{name}": KEY_FALSE_ALARMS,
            f"candidates.number#{name}": 12,
        }
    return records.write.options(
        **options,
        **{f"parquet.bloom.filter.{name}": value for name, value in bloom.items()},
    )
