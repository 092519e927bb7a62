"""Base class for indexes, covering storage layout and incremental maintenance as the table changes."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import replace
from functools import reduce
from typing import Any, ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from seekframe.columns import ROW_ID
from seekframe.operators.lookup import LookupValues, hash_bucket_sql
from seekframe.session import broadcast_if_small, materialize
from seekframe.sources.snapshot import IndexRecord, Snapshot
from seekframe.sources.store import FILE, INDEX_FOLDER, RowStore, is_file_in

BUCKET = "bucket"

TABLE_BYTES_PER_BUCKET = 256 * 1024 * 1024
MIN_BUCKETS = 8
# Maximum number of extra shuffle partitions, beyond one per bucket, used when writing a part.
SPARE_PARTITIONS = 4096
# Use smaller row groups and pages than the defaults so that lookups can skip more data.
FINE_GRAINED_PARQUET = {
    "parquet.block.size": 32 * 1024 * 1024,
    "parquet.page.row.count.limit": 2048,
}


class Index(ABC):
    """An index as of a specific table version.

    Entries are partitioned by hash bucket of ``key`` and sorted by ``key``. A lookup reads only the
    partitions for its keys and uses Parquet statistics to skip pages within them. A bucket skewed
    by a hot key is split across multiple files on write.
    """

    kind: ClassVar[str]
    key: ClassVar[str]

    def __init__(self, store: RowStore, snapshot: Snapshot, record: IndexRecord):
        self.store = store
        self.snapshot = snapshot
        self.record = record

    @abstractmethod
    def derive(self, rows: DataFrame) -> DataFrame:
        """Compute the index entries for the given table rows."""

    @property
    def is_current(self) -> bool:
        """Whether the table's rows are unchanged since the last build or refresh."""
        return all(
            segment.version <= self.record.version
            for segment in self.snapshot.segments + self.snapshot.retired
        )

    def table_rows(self, near: DataFrame | None = None) -> DataFrame:
        """Return the table's rows as of this snapshot; see ``RowStore.rows_near``."""
        return self.store.rows_near(self.snapshot, near)

    def stored(self, lookup_keys: LookupValues | None = None) -> DataFrame:
        """Return the stored entries for ``lookup_keys`` (all keys by default) as of the last build or refresh."""
        if self.record.erased is None:
            return self._read(self.record.parts, lookup_keys).drop(FILE)
        base_part, *delta_parts = self.record.parts
        base_entries = self._without(
            self._read([base_part], lookup_keys).drop(FILE), self._erased_ids()
        )
        if not delta_parts:
            return base_entries
        return base_entries.unionByName(
            self._read(delta_parts, lookup_keys).drop(FILE), allowMissingColumns=True
        )

    def entries(
        self, lookup_keys: LookupValues | None = None, with_unindexed: bool = True
    ) -> DataFrame:
        """Return up-to-date entries for ``lookup_keys`` without modifying the stored index.

        Stale entries for updated or deleted rows are filtered out, and entries for unindexed rows
        are computed at query time.
        """
        current = self._without_retired(self.stored(lookup_keys))
        if not with_unindexed or (unindexed := self._unindexed()) is None:
            return current
        unindexed = (
            unindexed if lookup_keys is None else lookup_keys.keep(unindexed, self.key)
        )
        return current.unionByName(unindexed, allowMissingColumns=True)

    def build(self, *, entries: DataFrame | None = None) -> IndexRecord:
        """Write entries for all rows, computing them if not provided. The index exists once the record is committed."""
        return self._write(
            self.derive(self.table_rows()) if entries is None else entries,
            self._blank(),
        )

    def refresh(self, consolidate: bool = False) -> IndexRecord:
        """Refresh the index incrementally, at a cost proportional to the changes rather than the table size.

        Only rows newer than the index are processed, and their entries are appended as a delta part. Updates and
        deletes do not rewrite the large base (first) part: their row ids are stored as tombstones, and only the delta
        parts are compacted to remove them. With ``consolidate``, base files that contain tombstoned entries are
        compacted too. Once the delta parts are larger than the base part, all parts are compacted into one.
        """
        stale_ids = self.store.row_ids_retired_after(self.snapshot, self.record.version)
        tombstoned = self.record if stale_ids is None else self._erase(stale_ids)
        record, dfs = (
            self._with_record(tombstoned)._purge()
            if consolidate and tombstoned.erased
            else (tombstoned, [])
        )
        base_part, *delta_parts = record.parts
        if stale_ids is not None or dfs or (consolidate and len(delta_parts) > 1):
            if self._is_outweighed(record):
                record = self._blank()
                dfs = [self._without_retired(self.stored()).drop(BUCKET)]
            elif delta_parts:
                dfs.append(
                    self._without_retired(self._read(delta_parts).drop(FILE)).drop(
                        BUCKET
                    )
                )
                record = replace(record, parts={base_part: record.parts[base_part]})
        if (unindexed := self._unindexed()) is not None:
            dfs.append(unindexed)
        if dfs:
            record = self._write(reduce(DataFrame.unionByName, dfs), record)
        if tombstoned.erased not in (self.record.erased, record.erased):
            self.store.files.release(self.store.path(tombstoned.erased))
        return record

    def _is_outweighed(self, record: IndexRecord) -> bool:
        """Return whether the base part files retained by ``record`` make up less than half of the index by size."""
        base_files, *delta_files = (
            self.store.files.data_files(self.store.path(part)) for part in record.parts
        )
        retained_bytes = sum(
            base_files[name].bytes for name in base_files.keys() - record.dropped
        )
        base_bytes = sum(
            base_files[name].bytes for name in base_files.keys() - self.record.dropped
        )
        return 2 * retained_bytes < base_bytes + sum(
            file.bytes for files in delta_files for file in files.values()
        )

    def _with_record(self, record: IndexRecord) -> Index:
        return type(self)(self.store, self.snapshot, record)

    def _read(
        self, parts: Iterable[str], lookup_keys: LookupValues | None = None
    ) -> DataFrame:
        """Read the entries for ``lookup_keys`` from ``parts``, including tombstoned ones, with their file paths."""
        reader = self.store.spark.read.schema(
            StructType.fromJson(self.record.entry_schema)
        )
        scan = reader.option("basePath", self.store.path(INDEX_FOLDER)).parquet(
            *map(self.store.path, parts)
        )
        entries = scan.selectExpr("* EXCEPT (part)", f"_metadata.file_path AS {FILE}")
        if self.record.dropped:
            base_part_uri = self._first_part_address()
            entries = entries.where(
                ~is_file_in([base_part_uri + name for name in self.record.dropped])
            )
        return (
            entries
            if lookup_keys is None
            else lookup_keys.keep(self._near(entries, lookup_keys), self.key)
        )

    def _near(self, entries: DataFrame, lookup_keys: LookupValues) -> DataFrame:
        return lookup_keys.keep_buckets(entries, self.key, BUCKET, self.record.buckets)

    def _first_part_address(self) -> str:
        return self.store.files.address(self.store.path(next(iter(self.record.parts))))

    def _erased_ids(self) -> DataFrame:
        row_ids = self.store.spark.read.schema(f"{ROW_ID} long").parquet(
            self.store.path(self.record.erased)
        )
        return broadcast_if_small(row_ids, self.record.erased_rows)

    def _erase(self, row_ids: DataFrame) -> IndexRecord:
        """Add ``row_ids`` to the base part's tombstones and return the updated record."""
        tombstone_dir = self.store.new_folder(INDEX_FOLDER, "erased-")
        row_ids = row_ids.union(self._erased_ids()) if self.record.erased else row_ids
        num_tombstones = materialize(
            row_ids.distinct(), self.store.path(tombstone_dir)
        ).count()
        record = replace(
            self.record,
            version=self.snapshot.version,
            erased=tombstone_dir,
            erased_rows=num_tombstones,
        )
        return self._with_first_recounted(record)

    def _purge(self) -> tuple[IndexRecord, list[DataFrame]]:
        """Return a record that excludes files with tombstoned entries, and any live entries from those files."""
        entries = self._read(list(self.record.parts)[:1])
        tombstones = self._erased_ids()
        file_uris = [
            uri
            for (uri,) in self._holding(entries, tombstones)
            .select(FILE)
            .distinct()
            .collect()
        ]
        file_names = [uri.removeprefix(self._first_part_address()) for uri in file_uris]
        record = replace(
            self.record,
            erased=None,
            erased_rows=0,
            dropped=sorted(self.record.dropped + file_names),
        )
        live_entries = self._without(
            entries.where(is_file_in(file_uris)).drop(FILE), tombstones
        ).drop(BUCKET)
        return self._with_first_recounted(record), [live_entries] if file_uris else []

    def _with_first_recounted(self, record: IndexRecord) -> IndexRecord:
        base_part, stats = next(iter(record.parts.items()))
        base_index = self._with_record(replace(record, parts={base_part: stats}))
        return replace(
            record, parts=record.parts | {base_part: base_index._recounted(stats)}
        )

    def _recounted(self, stats: dict[str, Any]) -> dict[str, Any]:
        """Return updated statistics for a single-part index after entries have been removed."""
        return stats

    def _holding(self, entries: DataFrame, row_ids: DataFrame) -> DataFrame:
        """Return the entries that reference any of ``row_ids``."""
        return entries.join(row_ids, ROW_ID, "left_semi")

    def _unindexed(self) -> DataFrame | None:
        rows = self.store.rows_written_after(self.snapshot, self.record.version)
        return None if rows is None else self.derive(rows)

    def _without_retired(self, entries: DataFrame) -> DataFrame:
        row_ids = self.store.row_ids_retired_after(self.snapshot, self.record.version)
        return entries if row_ids is None else self._without(entries, row_ids)

    def _without(self, entries: DataFrame, row_ids: DataFrame) -> DataFrame:
        return entries.join(row_ids, ROW_ID, "left_anti")

    def _blank(self) -> IndexRecord:
        """Return an empty index record with a bucket count based on the current table size."""
        num_buckets = math.ceil(
            sum(segment.bytes for segment in self.snapshot.segments)
            / TABLE_BYTES_PER_BUCKET
        )
        return replace(
            self.record,
            parts={},
            buckets=max(MIN_BUCKETS, num_buckets),
            erased=None,
            erased_rows=0,
            dropped=[],
        )

    def _write(self, entries: DataFrame, record: IndexRecord) -> IndexRecord:
        """Write ``entries`` as a new part and return ``record`` with that part added."""
        part = self.store.new_folder(INDEX_FOLDER, "part=")
        bucketed = self._bucketed(entries, record)
        stats = self._save(bucketed, self.store.path(part), record)
        self.store.files.claim(self.store.path(part))
        schema = StructType(
            [*bucketed.schema, StructField("part", StringType())]
        ).jsonValue()
        return replace(
            record,
            version=self.snapshot.version,
            parts=record.parts | {part: stats},
            entry_schema=schema,
        )

    def _bucketed(self, entries: DataFrame, record: IndexRecord) -> DataFrame:
        """Add the bucket column and rebalance the entries by bucket for writing."""
        bucketed = entries.selectExpr(
            "*", f"{hash_bucket_sql(self.key, record.buckets)} AS {BUCKET}"
        )
        # Extra partitions reduce hash collisions between buckets; AQE coalesces small ones and splits skewed ones.
        return bucketed.hint(
            "rebalance",
            record.buckets + min(15 * record.buckets, SPARE_PARTITIONS),
            BUCKET,
        )

    def _save(
        self, bucketed: DataFrame, path: str, record: IndexRecord
    ) -> dict[str, Any]:
        """Write the next part of ``record`` to ``path`` and return the statistics to store for it."""
        writer = bucketed.sortWithinPartitions(BUCKET, self.key).write.options(
            **FINE_GRAINED_PARQUET
        )
        writer.partitionBy(BUCKET).parquet(path)
        return {}
