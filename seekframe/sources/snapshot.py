"""Table metadata stored in each commit: schema, segments, indexes and committed batches."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql.types import LongType, StructField, StructType

from seekframe.columns import ROW_ID


class Batch(NamedTuple):
    """A writer's increasing batch id, used for idempotent writes. A table commits each once and ignores replays."""

    writer: str
    number: int

    @property
    def as_writer(self) -> str:
        """The writer name used to commit this batch's sub-batches."""
        return f"{self.writer} #{self.number}"


@dataclass(frozen=True)
class Segment:
    """The Parquet folder from one write, or the external files that one commit registered in place (``adopted``).

    ``version`` is the version of its latest record. ``retires`` counts its updates and deletes. ``dropped`` lists
    the files replaced by compaction, which ``files`` and ``bytes`` exclude. For a large segment, ``id_ranges``
    points to a metadata file with the min and max row id and the row count of each data file.
    """

    folder: str
    version: int
    files: int
    bytes: int
    retires: int = 0
    adopted: bool = False
    dropped: list[str] = field(default_factory=list)
    id_ranges: str | None = None


@dataclass(frozen=True)
class IndexRecord:
    """An index's entry in the table metadata.

    The index covers rows written up to ``version``. ``parts`` maps each folder of index entries to its statistics.
    The first part is large and rarely rewritten: the ``erased`` folder holds tombstones (row ids) for the
    ``erased_rows`` rows whose entries in it are stale, and ``dropped`` lists its files that are entirely obsolete.
    """

    name: str
    kind: str
    columns: list[str]
    options: dict[str, Any]
    version: int = 0
    parts: dict[str, dict[str, Any]] = field(default_factory=dict)
    model: str | None = None
    buckets: int = 0
    entry_schema: dict[str, Any] = field(default_factory=dict)
    erased: str | None = None
    erased_rows: int = 0
    dropped: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class Snapshot:
    """The metadata of one table version.

    ``retired`` tracks the ids of updated and deleted rows from compacted segments for as long as an
    index holds their old versions. ``progress`` is the last committed batch number per writer. ``listings`` maps
    the URI of each external folder that was registered or loaded to the manifest of files ingested from it.
    Files are written with Bloom filters on the ``keys`` columns.
    """

    schema_json: dict[str, Any]
    version: int = 0
    committed_at: float = 0.0
    operation: str = ""
    next_row_id: int | None = 0
    segments: list[Segment] = field(default_factory=list)
    retired: list[Segment] = field(default_factory=list)
    indexes: dict[str, IndexRecord] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)
    listings: dict[str, str] = field(default_factory=dict)
    keys: list[str] = field(default_factory=list)

    @classmethod
    def from_json(cls, state: dict[str, Any]) -> Snapshot:
        """Deserialize a snapshot from its commit log entry."""
        nested_fields = {
            "segments": [Segment(**entry) for entry in state["segments"]],
            "retired": [Segment(**entry) for entry in state["retired"]],
            "indexes": {
                name: IndexRecord(**entry) for name, entry in state["indexes"].items()
            },
        }
        return cls(**state | nested_fields)

    @cached_property
    def schema(self) -> StructType:
        """The declared table schema."""
        return StructType.fromJson(self.schema_json)

    @cached_property
    def row_schema(self) -> StructType:
        """The schema with the row id first, followed by the other declared columns."""
        return StructType(
            [
                StructField(ROW_ID, LongType()),
                *(f for f in self.schema if f.name != ROW_ID),
            ]
        )

    @property
    def is_large(self) -> bool:
        """Whether any segment is large enough to benefit from data skipping."""
        return any(segment.id_ranges for segment in self.segments)

    def has_committed(self, batch: Batch | None) -> bool:
        """Return whether ``batch`` is already committed as of this version."""
        return (
            batch is not None
            and batch.writer in self.progress
            and batch.number <= self.progress[batch.writer]
        )

    def folders(self) -> set[str]:
        """Return the table-managed folders and metadata files that this version references."""
        referenced = {
            segment.folder
            for segment in self.segments + self.retired
            if not segment.adopted
        }
        referenced.update(
            self.listings.values(),
            (segment.id_ranges for segment in self.segments + self.retired),
        )
        for index in self.indexes.values():
            referenced.update(index.parts, [index.model, index.erased])
            referenced.update(stats.get("zones") for stats in index.parts.values())
        return referenced - {None}

    def dropped_files(self) -> set[str]:
        """Return the files within ``folders()`` that neither this version nor any later one references."""
        dropped_by_folder = [
            (segment.folder, segment.dropped)
            for segment in self.segments
            if not segment.adopted
        ]
        dropped_by_folder += [
            (next(iter(index.parts)), index.dropped) for index in self.indexes.values()
        ]
        return {folder + name for folder, names in dropped_by_folder for name in names}
