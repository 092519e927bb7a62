"""Create, look up, refresh and describe the indexes of a table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType

from seekframe.columns import VERSION, sql_literal, require_columns
from seekframe.errors import AlreadyExistsError, NotFoundError, SchemaError
from seekframe.functions.text import resolve_tokenizer
from seekframe.functions.vectors import resolve_metric
from seekframe.indexes.base import Index
from seekframe.indexes.hamming import HammingIndex
from seekframe.indexes.scalar import (
    BitmapIndex,
    BTreeIndex,
    LabelListIndex,
    ScalarIndex,
)
from seekframe.indexes.text import TextIndex
from seekframe.indexes.vector import FlatVectorIndex, VectorIndex
from seekframe.operators.multi_index import default_substring_count
from seekframe.operators.quantizer import PartitionCount, Quantizer, default_sub_vectors
from seekframe.session import run_concurrently
from seekframe.sources.schema import vector_dimensions
from seekframe.sources.snapshot import IndexRecord, Snapshot
from seekframe.sources.store import RowStore

INDEX_KINDS: dict[str, type[Index]] = {
    index_cls.kind: index_cls
    for index_cls in (
        BTreeIndex,
        BitmapIndex,
        LabelListIndex,
        TextIndex,
        VectorIndex,
        FlatVectorIndex,
        HammingIndex,
    )
}


@dataclass(frozen=True)
class IndexSpec:
    """Specification of an index to build. The index is named after its columns, e.g. ``body_idx``."""

    kind: str
    columns: Sequence[str]
    options: dict[str, Any] = field(default_factory=dict)
    model: Quantizer | None = None

    @classmethod
    def scalar(cls, column: str, kind: str = "BTree") -> IndexSpec:
        """Return a spec for a ``BTree``, ``Bitmap`` or ``LabelList`` index."""
        if not issubclass(INDEX_KINDS.get(kind, Index), ScalarIndex):
            raise ValueError(f"{kind!r} is not a kind of scalar index")
        return cls(kind, [column])

    @classmethod
    def text(
        cls, *columns: str, tokenizer: str = "simple", with_positions: bool = True
    ) -> IndexSpec:
        """Return a spec for a full-text index on one or more columns."""
        options = {
            "tokenizer": resolve_tokenizer(tokenizer),
            "with_positions": with_positions,
        }
        return cls(TextIndex.kind, columns, options)

    @classmethod
    def vector(
        cls,
        column: str,
        metric: str | None = None,
        partitions: PartitionCount = None,
        sub_vectors: int | None = None,
        compressed: bool = True,
        include: Sequence[str] = (),
        code_bytes: int | None = None,
    ) -> IndexSpec:
        """Return a spec for an IVF-PQ index, or for an IVF-Flat index of full vectors if ``compressed=False``.

        ``sub_vectors`` must divide the vector dimension; by default each sub-vector has up to 16 elements.
        ``partitions`` is a count (up to 256 by default), or ``"two_level"`` to scale the count with the table size.
        The ``include`` columns are stored in the index entries, so searches can filter on them without joining the
        table. If the vector column is included, refinement does not read the table either.

        The ``hamming`` metric gives an exact index on binary codes of length ``code_bytes``, split into
        ``sub_vectors`` substrings.
        """
        if resolve_metric(metric) == "hamming":
            if not code_bytes:
                raise ValueError(
                    "an index under the Hamming metric needs code_bytes, the length of the codes"
                )
            options = {
                "dimension": code_bytes,
                "sub_vectors": sub_vectors or default_substring_count(code_bytes),
            }
            return cls(HammingIndex.kind, [column], {"metric": "hamming", **options})
        kind = VectorIndex.kind if compressed else FlatVectorIndex.kind
        ivf_options = {
            "partitions": partitions,
            "sub_vectors": sub_vectors,
            "include": list(include),
        }
        return cls(kind, [column], {"metric": resolve_metric(metric), **ivf_options})

    @classmethod
    def from_model(cls, column: str, model: Quantizer) -> IndexSpec:
        """Return a spec for a vector index that uses a pretrained model."""
        spec = cls.vector(
            column,
            model.metric,
            len(model.centroids),
            model.sub_vectors or None,
            model.sub_vectors > 0,
        )
        return cls(spec.kind, spec.columns, spec.options, model)

    @property
    def name(self) -> str:
        """The index name, derived from its columns."""
        return "_".join([*self.columns, "idx"])


class IndexCatalog:
    """The indexes of one table. The index list is stored in the table's commits, so changes to it are atomic."""

    def __init__(self, store: RowStore):
        self._store = store

    def __getitem__(self, name: str) -> Index:
        """Return the named index as of the latest table version."""
        snapshot = self._store.snapshot()
        if name not in snapshot.indexes:
            raise NotFoundError(
                f"there is no index {name!r}; the indexes are {sorted(snapshot.indexes)}"
            )
        return self._open(snapshot, snapshot.indexes[name])

    def all(self, snapshot: Snapshot | None = None) -> list[Index]:
        """Return all indexes as of ``snapshot``, which defaults to the latest table version."""
        snapshot = snapshot or self._store.snapshot()
        return [self._open(snapshot, record) for record in snapshot.indexes.values()]

    def create(self, *specs: IndexSpec, replace: bool = False) -> list[Index]:
        """Build indexes concurrently and publish them in a single commit.

        An existing index with the same name is an error unless ``replace`` is set, in which case it stays in use
        until the commit.
        """
        base = self._store.snapshot()
        existing_names = [spec.name for spec in specs if spec.name in base.indexes]
        if existing_names and not replace:
            raise AlreadyExistsError(f"these indexes exist already: {existing_names}")
        pending = [self._open(base, _build_index_record(spec, base)) for spec in specs]
        tasks = [
            partial(index.build, spec.model) if spec.model else index.build
            for index, spec in zip(pending, specs)
        ]
        records = run_concurrently(self._store.spark, *tasks)
        snapshot = self._store.commit(
            base, "create_index", indexes=base.indexes | {r.name: r for r in records}
        )
        return [self._open(snapshot, record) for record in records]

    def ensure(self, *specs: IndexSpec) -> list[Index]:
        """Return the indexes for ``specs``, building any that are missing or have a different kind or options."""
        snapshot = self._store.snapshot()

        def has_matching_index(spec: IndexSpec) -> bool:
            expected = _build_index_record(spec, snapshot)
            actual = snapshot.indexes.get(spec.name)
            return actual is not None and (actual.kind, actual.options) == (
                expected.kind,
                expected.options,
            )

        missing = [spec for spec in specs if not has_matching_index(spec)]
        built = (
            {index.record.name: index for index in self.create(*missing, replace=True)}
            if missing
            else {}
        )
        return [built.get(spec.name) or self[spec.name] for spec in specs]

    def refresh(self, consolidate: bool = False) -> list[str]:
        """Refresh all indexes and return the names of those that changed; see ``Index.refresh``."""
        base = self._store.snapshot()
        tasks = [
            partial(self._open(base, record).refresh, consolidate)
            for record in base.indexes.values()
        ]
        changed = {
            r.name: r
            for r in run_concurrently(self._store.spark, *tasks)
            if r != base.indexes[r.name]
        }
        if changed or base.retired:
            self._store.commit(
                base, "refresh_indexes", indexes=base.indexes | changed, retired=[]
            )
        return sorted(changed)

    def describe(self) -> DataFrame:
        """Return the ``index_name``, ``index_type`` and ``column_names`` of each index."""
        records = self._store.snapshot().indexes.values()
        columns = {
            "index_name": pa.array([record.name for record in records], pa.string()),
            "index_type": pa.array([record.kind for record in records], pa.string()),
            "column_names": pa.array(
                [record.columns for record in records], pa.list_(pa.string())
            ),
        }
        return self._store.spark.createDataFrame(pa.table(columns))

    def statistics(self, names: Sequence[str] | None = None) -> DataFrame:
        """Return the number of indexed and unindexed live rows for each named index (all indexes by default).

        The columns are ``index_name``, ``index_type``, ``metric``, ``indexed_rows``,
        ``unindexed_rows`` and ``num_indices``, the number of stored parts. Unknown names get zero counts.
        """
        snapshot = self._store.snapshot()

        def to_sql(value: str | None) -> str:
            return (
                "string(NULL)"
                if value is None
                else sql_literal(value.encode(), StringType())
            )

        def build_stats_expr(name: str) -> str:
            record = snapshot.indexes.get(name)
            if record is None:
                return (
                    f"struct({to_sql(name)}, {to_sql(None)}, {to_sql(None)}, 0L, 0L, 0)"
                )
            metric = (
                record.options["metric"].capitalize()
                if "metric" in record.options
                else None
            )
            counts = f"count_if({VERSION} <= {record.version}), count_if({VERSION} > {record.version})"
            return f"struct({to_sql(name)}, {to_sql(record.kind)}, {to_sql(metric)}, {counts}, {len(record.parts)})"

        stats_exprs = ", ".join(
            map(build_stats_expr, snapshot.indexes if names is None else names)
        )
        fields = """index_name: string, index_type: string, metric: string,
                    indexed_rows: bigint, unindexed_rows: bigint, num_indices: int"""
        rows = self._store.live_records(snapshot)
        stats = rows.selectExpr(
            f"CAST(array({stats_exprs}) AS array<struct<{fields}>>) AS each"
        )
        return stats.selectExpr("inline(each)")

    def _open(self, snapshot: Snapshot, record: IndexRecord) -> Index:
        return INDEX_KINDS[record.kind](self._store, snapshot, record)


def _build_index_record(spec: IndexSpec, snapshot: Snapshot) -> IndexRecord:
    """Validate ``spec`` against the table schema and return its record, with schema-derived options filled in."""
    require_columns(spec.columns, snapshot.schema.names)
    options = dict(spec.options)
    if spec.kind == TextIndex.kind:
        if not spec.columns or any(
            snapshot.schema[name].dataType != StringType() for name in spec.columns
        ):
            raise SchemaError(
                f"a text index needs text columns, not {list(spec.columns)}"
            )
    elif spec.kind == HammingIndex.kind:
        if snapshot.schema[spec.columns[0]].dataType != BinaryType():
            raise SchemaError(
                f"the Hamming metric needs a binary column, not {spec.columns[0]}"
            )
    elif issubclass(INDEX_KINDS[spec.kind], VectorIndex):
        dimension = vector_dimensions(snapshot.schema).get(spec.columns[0])
        if dimension is None or (spec.model and spec.model.dimension != dimension):
            raise SchemaError(
                f"{spec.columns[0]} is not a vector column of a suitable declared length"
            )
        if spec.kind == FlatVectorIndex.kind:
            options["sub_vectors"] = None
        elif options["sub_vectors"] is None:
            options["sub_vectors"] = default_sub_vectors(dimension)
        options["dimension"] = dimension
        require_columns(options["include"], snapshot.schema.names)
    return IndexRecord(spec.name, spec.kind, list(spec.columns), options)
