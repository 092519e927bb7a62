"""Table maintenance: compaction of small or outdated files, and snapshot expiration."""

from __future__ import annotations

import math
import posixpath
import time
from dataclasses import dataclass, field, replace
from datetime import timedelta
from itertools import takewhile
from typing import NamedTuple

from seekframe.columns import CHANGE, DELETED, INSERTED, ROW_ID, VERSION
from seekframe.sources.snapshot import Segment, Snapshot
from seekframe.sources.store import (
    DATA_FOLDER,
    FILE,
    INDEX_FOLDER,
    RowStore,
    is_file_in,
)

MIN_TARGET_FILE_BYTES = 16 * 1024 * 1024
MAX_TARGET_FILE_BYTES = 256 * 1024 * 1024
DEFAULT_RETENTION = timedelta(days=7)


@dataclass(frozen=True)
class CompactionReport:
    """The number of files and segments that a compaction added to and removed from the current version."""

    files_added: int = 0
    files_removed: int = 0
    segments_added: int = 0
    segments_removed: int = 0


@dataclass(frozen=True)
class PruneReport:
    """The versions and bytes removed by snapshot expiration.

    ``left_behind`` maps paths to their size in bytes if no retained version references them but
    another process wrote them. The library leaves their removal to the storage owner.
    """

    versions_removed: int = 0
    bytes_removed: int = 0
    left_behind: dict[str, int] = field(default_factory=dict)

    def followed_by(self, later: PruneReport) -> PruneReport:
        """Combine this report with that of a later prune."""
        versions = self.versions_removed + later.versions_removed
        freed = self.bytes_removed + later.bytes_removed
        return PruneReport(versions, freed, later.left_behind)


@dataclass(frozen=True)
class StorageStats:
    """The latest version's data file count, and the whole table's retained versions and storage usage."""

    data_files: int
    kept_versions: int
    stored_files: int
    stored_bytes: int


def footprint(store: RowStore) -> StorageStats:
    """Compute storage statistics for a table."""
    data_files = sum(segment.files for segment in store.snapshot().segments)
    return StorageStats(
        data_files, len(store.versions()), *store.files.usage(store.folder)
    )


class _SegmentFile(NamedTuple):
    bytes: int
    folder: str
    version: int
    name: str
    address: str


def compact(store: RowStore, target_file_bytes: int | None = None) -> CompactionReport:
    """Rewrite small files and files with outdated records, and replace them in a single commit.

    Small files are selected in ascending size order while they are under half the target size or the selection still
    fits in one file. No other files are rewritten. Row ids and versions are preserved, so indexes stay valid. The new
    files hold sorted, disjoint row id ranges, so a lookup by id opens only one of them.
    The default target is the largest size that gives each core one file, clamped to between 16 and 256 MB.
    """
    base = state = store.snapshot()
    bytes_per_core = (
        sum(segment.bytes for segment in base.segments)
        // store.spark.sparkContext.defaultParallelism
    )
    target_bytes = target_file_bytes or min(
        MAX_TARGET_FILE_BYTES, max(MIN_TARGET_FILE_BYTES, bytes_per_core)
    )
    base_files = files = _live_files(store, base)
    outdated = _files_with_outdated_records(store, base)
    while selected := _select_files_to_compact(files, outdated, target_bytes):
        # Output files may be small enough for another pass. Include all of them to keep row id ranges disjoint.
        extra_files = sorted(files - base_files - set(selected))
        staged_folders = state.folders() - base.folders()
        file_count = _target_file_count_for_live_rows(
            store, state, selected, target_bytes
        ) + len(extra_files)
        state, outdated = (
            _rewrite_files(store, state, selected + extra_files, file_count),
            set(),
        )
        for folder in staged_folders - state.folders():
            store.files.release(store.path(folder))
        files = _live_files(store, state)
    if state is base:
        return CompactionReport()
    retired = _save_retired_row_ids(store, base)
    store.commit(
        base,
        "compact",
        segments=state.segments,
        retired=retired,
        next_row_id=store.next_row_id(base),
    )
    segments, base_segments = (
        {(s.folder, s.version) for s in snapshot.segments} for snapshot in (state, base)
    )
    changes = (
        files - base_files,
        base_files - files,
        segments - base_segments,
        base_segments - segments,
    )
    return CompactionReport(*map(len, changes))


def _live_files(store: RowStore, snapshot: Snapshot) -> set[_SegmentFile]:
    files = set()
    for segment in snapshot.segments:
        sizes, uri = store.file_sizes(snapshot, segment), store.files.address(
            store.location(segment)
        )
        files.update(
            _SegmentFile(size, segment.folder, segment.version, name, uri + name)
            for name, size in sizes.items()
        )
    return files


def _files_with_outdated_records(store: RowStore, snapshot: Snapshot) -> set[str]:
    """Return the URIs of the files that contain superseded records or tombstones."""
    deltas = [segment for segment in snapshot.segments if segment.retires]
    if not deltas:
        return set()
    stale_df = store.outdated_records(snapshot).union(
        store.records(snapshot, deltas).where(f"{CHANGE} = '{DELETED}'")
    )
    return {uri for (uri,) in stale_df.select(FILE).distinct().collect()}


def _target_file_count(files: list[_SegmentFile], target_bytes: int) -> int:
    return min(math.ceil(sum(file.bytes for file in files) / target_bytes), len(files))


def _target_file_count_for_live_rows(
    store: RowStore, state: Snapshot, files: list[_SegmentFile], target_bytes: int
) -> int:
    """Return ``_target_file_count`` adjusted for the fraction of records that are still live."""
    max_files = _target_file_count(files, target_bytes)
    if max_files == 1 or not any(segment.retires for segment in state.segments):
        return max_files
    file_filter = is_file_in([file.address for file in files])
    live = store.live_records(state).where(file_filter).count()
    total = store.records(state, state.segments).where(file_filter).count()
    return max(
        1,
        min(
            max_files,
            math.ceil(
                sum(file.bytes for file in files) * live / max(total, 1) / target_bytes
            ),
        ),
    )


def _select_files_to_compact(
    files: set[_SegmentFile], outdated: set[str], target_bytes: int
) -> list[_SegmentFile]:
    """Return the files to rewrite, or none if that would neither remove a record nor reduce the file count."""
    selected = [file for file in files if file.address in outdated]
    selected_bytes = sum(file.bytes for file in selected)
    for file in sorted(files.difference(selected)):
        if (
            2 * file.bytes >= target_bytes
            and selected_bytes + file.bytes > target_bytes
        ):
            break
        selected.append(file)
        selected_bytes += file.bytes
    return (
        selected
        if outdated or _target_file_count(selected, target_bytes) < len(selected)
        else []
    )


def _rewrite_files(
    store: RowStore, state: Snapshot, selected: list[_SegmentFile], file_count: int
) -> Snapshot:
    """Write the live records of the ``selected`` files to a new segment and return the uncommitted snapshot."""
    records = (
        store.live_records(state)
        .where(is_file_in([file.address for file in selected]))
        .drop(FILE)
    )
    retained, version = [], 0
    for segment in state.segments:
        removed = [
            file
            for file in selected
            if (file.folder, file.version) == (segment.folder, segment.version)
        ]
        version = max(version, segment.version if removed else 0)
        if len(removed) < segment.files:
            size = sum(f.bytes for f in removed)
            dropped = sorted([*segment.dropped, *(f.name for f in removed)])
            retained.append(
                replace(
                    segment,
                    files=segment.files - len(removed),
                    bytes=segment.bytes - size,
                    dropped=dropped,
                )
            )
    clustered_df = (
        records.repartitionByRange(file_count, ROW_ID)
        if file_count > 1
        else records.coalesce(1)
    )
    segments = [*retained, store.write_segment(clustered_df, version, keys=state.keys)]
    return replace(
        state, segments=[replace(segment, retires=0) for segment in segments]
    )


def _save_retired_row_ids(store: RowStore, base: Snapshot) -> list[Segment]:
    """Save the ids of updated and deleted rows whose old versions are still in an index."""
    oldest = min(
        (index.version for index in base.indexes.values()), default=base.version
    )
    deltas = [
        segment
        for segment in base.segments + base.retired
        if segment.retires and segment.version > oldest
    ]
    if not deltas:
        return []
    records = (
        store.records(base, deltas)
        .where(f"{CHANGE} <> '{INSERTED}'")
        .select(ROW_ID, CHANGE, VERSION)
    )
    return [
        store.write_segment(
            records, max(s.version for s in deltas), sum(s.retires for s in deltas)
        )
    ]


def prune(
    store: RowStore,
    older_than: timedelta = DEFAULT_RETENTION,
    delete_unverified: bool = False,
) -> PruneReport:
    """Expire the versions committed more than ``older_than`` ago. The latest version is always retained.

    ``delete_unverified`` also deletes orphan folders that no commit references, as left by failed writes.
    An in-progress write looks the same, so use it only when there are no concurrent writers.
    """
    snapshots = {
        version: Snapshot.from_json(store.commits.read(version))
        for version in store.commits.versions()
    }
    readable = [version for version in store.versions() if version in snapshots]
    cutoff = time.time() - older_than.total_seconds()
    expiring = list(
        takewhile(
            lambda version: snapshots[version].committed_at <= cutoff, readable[:-1]
        )
    )
    retained = readable[len(expiring) :]
    if expiring:
        store.expire_before(retained[0])

    expired = [version for version in snapshots if version < retained[0]]
    to_delete = {
        folder for version in expired for folder in snapshots[version].folders()
    }
    if delete_unverified:
        for parent in (DATA_FOLDER, INDEX_FOLDER):
            to_delete.update(
                f"{parent}/{name}" for name in store.files.names(store.path(parent))
            )
    referenced = {
        folder for version in retained for folder in snapshots[version].folders()
    }
    to_delete -= referenced | {posixpath.dirname(folder) for folder in referenced}
    to_delete |= snapshots[retained[0]].dropped_files()

    # Delete commit files last, so that after an interruption the next run can still find what is left to remove.
    paths = [
        *map(store.path, sorted(to_delete, reverse=True)),
        *map(store.commits.path, expired),
    ]
    bytes_removed, skipped_paths = 0, {}
    for path in filter(store.files.exists, paths):
        size = store.files.usage(path).bytes
        if store.files.release(path):
            bytes_removed += size
        else:
            skipped_paths[path] = size
    return PruneReport(len(expiring), bytes_removed, skipped_paths)
