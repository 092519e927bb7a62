"""Prune a large table to the rows that may match a batch of keys, so that merge cost scales with the batch size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seekframe.columns import quoted
from seekframe.indexes.catalog import IndexCatalog
from seekframe.indexes.scalar import BTreeIndex
from seekframe.operators.lookup import LookupValues
from seekframe.session import fits_broadcast, materialize
from seekframe.sources.schema import KEY_TYPES
from seekframe.sources.snapshot import Snapshot
from seekframe.sources.store import RowStore


def lookup_rows_by_keys(
    store: RowStore, snapshot: Snapshot, keys: DataFrame
) -> DataFrame:
    """Return a superset of the table rows that match a row of ``keys`` on all its columns.

    A B-tree index on a key column supplies the row ids, so only their pages are read. If one of the table's declared
    key columns has few lookup values, they are also pushed down to the scan, where Bloom filters skip row groups.
    """
    lookup_columns = [
        field.name
        for field in keys.schema
        if isinstance(field.dataType, KEY_TYPES) and snapshot.is_large
    ]
    lookup_values = {
        name: LookupValues(keys.select(quoted(name))) for name in lookup_columns
    }
    btree_indexes = (
        index
        for index in IndexCatalog(store).all(snapshot)
        if isinstance(index, BTreeIndex)
    )
    index = next(
        (index for index in btree_indexes if index.record.columns[0] in lookup_values),
        None,
    )
    row_ids = None
    if index is not None:
        row_ids = materialize(
            index.row_ids(lookup_values[index.record.columns[0]].values)
        )
    rows = store.rows_near(
        snapshot, row_ids if row_ids is not None and fits_broadcast(row_ids) else None
    )
    pushdown_filters = (
        lookup_values[name].as_filter(name)
        for name in snapshot.keys
        if name in lookup_values
    )
    return rows.where(" AND ".join(filter(None, pushdown_filters)) or "true")
