"""Top-k similarity join that returns the best rows per query without emitting every scored pair.

Vector search and text search are both joins that keep a few rows per query. Spark co-locates blocks
of queries and rows, a ``Scorer`` scores a whole block at once, and each task emits only the top-k
rows per query. There are three join strategies:

* Broadcast: queries that pass a size check are broadcast, and the rows are searched in their input partitions.
* Grid: otherwise both sides are shuffled into a grid of bounded cells. Each group gets its own grid, sized
  by its row and query counts, so a skewed group with a third of all rows is split into many normal-sized cells.
* Bundle: if those queries each list many groups, one grid serves a *bundle* of groups. A query is shuffled once per
  bundle instead of once per group, and is streamed against the bundle's rows, so rows are rarely replicated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from seekframe.columns import RANK, ROW_ID, estimated_size_sql, quoted
from seekframe.functions.arrays import mark_run_starts
from seekframe.operators.block_search import COST, LIMIT, BlockSearch, Scorer
from seekframe.operators.queries import DEFAULT_LIMIT, QueryBatch
from seekframe.operators.ranking import top_k
from seekframe.session import (
    MAX_BROADCAST_BYTES,
    materialize,
    cpu_bound_partition_count,
    repartition_if_small,
)

MAX_BROADCAST_QUERIES = 16_384
# Above this many queries, scoring the rows costs more than repartitioning them to use idle cores.
SPREAD_ABOVE_QUERIES = 512

CELL_ROWS = 16_384
CELL_QUERIES = 4096
# Groups are hashed into this many grids, which bounds the size of the broadcast table of grid shapes.
MAX_GRIDS = 1 << 20
# Multipliers for the rows and queries per cell in a bundle, where each query is compared with only some of the rows.
BUNDLE_HEIGHT, BUNDLE_WIDTH = 8, 64
# Target average load factor of a bundle, which leaves headroom for uneven hashing of groups.
_BUNDLE_FILL = 0.75
_CELL = ["_grid", "_y", "_x"]


def find_best_matches(
    rows: DataFrame,
    queries: QueryBatch,
    scorer: Scorer,
    tie_break: Sequence[str] = (ROW_ID,),
    carry: Sequence[str] = (),
    outline: DataFrame | None = None,
) -> DataFrame:
    """Return the lowest-cost rows for each query.

    The result contains the query keys, the row's ``tie_break`` and ``carry`` columns, and ``_cost``.
    If the queries have a limit, it also has a 1-based ``rank`` ordered by cost and then ``tie_break``,
    which must uniquely identify a row. If ``rows`` is expensive to compute, pass an ``outline`` with
    the group column for ``rows`` or a superset of them; it is counted instead to size the per-group grids.
    """
    row_output_cols = list(dict.fromkeys([*tie_break, *carry]))
    group_cols = [queries.within] if queries.within else []
    readers = [scorer, *queries.conditions]
    query_output_cols = [*queries.keys, LIMIT]
    row_side = _project(
        rows, row_output_cols, group_cols, *(reader.row_columns for reader in readers)
    )
    queries_with_limit = queries.frame.withColumn(LIMIT, queries.limits())
    query_side = _project(
        queries_with_limit,
        query_output_cols,
        group_cols,
        *(reader.query_columns for reader in readers),
    )
    schema = StructType(
        [
            StructField(name, query_side.schema[name].dataType)
            for name in query_output_cols
        ]
        + [
            StructField(name, row_side.schema[name].dataType)
            for name in row_output_cols
        ]
        + [StructField(COST, DoubleType())]
    )
    search = BlockSearch(
        scorer,
        queries.conditions,
        queries.within,
        query_output_cols,
        row_output_cols,
        tie_break,
    )

    query_table = None if queries.large else _collect_if_small(query_side)
    if query_table is None:
        if queries.within and isinstance(
            query_side.schema[queries.within].dataType, ArrayType
        ):
            hits = _search_bundles(row_side, query_side, search, schema, queries.span)
        else:
            hits = _search_grid(
                row_side, query_side, search, schema, outline or row_side
            )
    else:
        row_side = (
            repartition_if_small(row_side, *tie_break)
            if len(query_table) > SPREAD_ABOVE_QUERIES
            else row_side
        )
        hits = _search_broadcast(row_side, query_table, search, schema)
    if queries.limit is None:
        return hits.drop(LIMIT)
    max_limit = (
        queries.largest_limit()
        if query_table is None
        else pc.max(query_table[LIMIT]).as_py() or DEFAULT_LIMIT
    )
    return (
        top_k(hits, queries.keys, [COST, *tie_break], max_limit)
        .where(f"{RANK} <= {LIMIT}")
        .drop(LIMIT)
    )


def _project(frame: DataFrame, *column_lists: Sequence[str]) -> DataFrame:
    return frame.selectExpr(
        *dict.fromkeys(quoted(name) for columns in column_lists for name in columns)
    )


def _collect_if_small(queries: DataFrame) -> pa.Table | None:
    """Collect the queries if they are within the broadcast count and size limits, otherwise return ``None``.

    The first fetch returns each query's size, but includes its data only if it fits an equal share of the byte limit.
    """
    packed = queries.select(
        F.struct("*").cast(queries.schema.toNullable()).alias("query")
    )
    with_size = packed.selectExpr(
        "query", f"{estimated_size_sql('query', queries.schema)} AS bytes"
    )
    query_if_small = f"if(bytes <= {MAX_BROADCAST_BYTES // MAX_BROADCAST_QUERIES}, query, NULL) AS query"
    head = (
        with_size.selectExpr(query_if_small, "bytes")
        .limit(MAX_BROADCAST_QUERIES + 1)
        .toArrow()
    )
    if (
        len(head) > MAX_BROADCAST_QUERIES
        or head["bytes"].to_numpy().sum() > MAX_BROADCAST_BYTES
    ):
        return None
    if head["query"].null_count:
        return queries.toArrow()
    return pa.table(head["query"].flatten(), queries.columns)


def _search_broadcast(
    rows: DataFrame, queries: pa.Table, search: BlockSearch, schema: StructType
) -> DataFrame:
    broadcast_queries = rows.sparkSession.sparkContext.broadcast(queries)
    rows_to_scan = rows if len(queries) else rows.limit(0)
    return rows_to_scan.mapInArrow(
        lambda batches: search.run(broadcast_queries.value, batches), schema
    )


def _search_grid(
    rows: DataFrame,
    queries: DataFrame,
    search: BlockSearch,
    schema: StructType,
    outline: DataFrame,
) -> DataFrame:
    rows, queries = (
        _assign_group_grids(rows, queries, search.within, outline)
        if search.within
        else _assign_single_grid(rows, queries)
    )
    row_cells, query_cells = map(
        _group_by_cell, _replicate_to_cells(rows, queries, search)
    )
    empty_result = to_arrow_schema(schema).empty_table()

    def search_cell(cell_rows: pa.Table, cell_queries: pa.Table) -> pa.Table:
        hit_batches = list(
            search.run(cell_queries, cell_rows.combine_chunks().to_batches())
        )
        return pa.Table.from_batches(hit_batches) if hit_batches else empty_result

    return row_cells.cogroup(query_cells).applyInArrow(search_cell, schema)


def _search_bundles(
    rows: DataFrame,
    queries: DataFrame,
    search: BlockSearch,
    schema: StructType,
    span: int | None,
) -> DataFrame:
    rows, queries = _assign_bundles(rows, queries, search.within, span)
    rows_per_cell = CELL_ROWS * BUNDLE_HEIGHT
    shapes = materialize(
        _compute_grid_shapes(rows, queries, rows_per_cell, CELL_QUERIES * BUNDLE_WIDTH)
    )
    num_shuffle_records = (
        shapes.selectExpr("sum(_rows * _width + _queries * _height)").first()[0] or 0
    )
    shapes = F.broadcast(shapes.drop("_rows", "_queries"))
    rows, queries = _replicate_to_cells(
        rows.join(shapes, "_grid"), queries.join(shapes, "_grid"), search
    )

    def pack_as_struct(side: DataFrame, name: str) -> DataFrame:
        payload = F.struct(*map(quoted, side.drop(*_CELL).columns)).cast(
            side.drop(*_CELL).schema.toNullable()
        )
        return side.select(
            *_CELL, F.lit(name == "_query").alias("_asks"), payload.alias(name)
        )

    combined = pack_as_struct(rows, "_row").unionByName(
        pack_as_struct(queries, "_query"), allowMissingColumns=True
    )
    num_partitions = max(
        cpu_bound_partition_count(rows.sparkSession),
        num_shuffle_records // rows_per_cell,
    )
    sorted_cells = combined.repartition(num_partitions, *_CELL).sortWithinPartitions(
        *_CELL, "_asks"
    )
    return sorted_cells.mapInArrow(partial(_search_sorted_cells, search), schema)


def _search_sorted_cells(
    search: BlockSearch, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer each cell's rows, which sort before its queries, then run the queries one batch at a time."""
    for _, runs in groupby(_iter_cell_runs(batches), itemgetter(0)):
        rows = []
        for _, is_query, run in runs:
            if not is_query:
                rows.append(run)
            elif rows:
                rows = [pa.concat_batches(rows)] if len(rows) > 1 else rows
                yield from search.run(pa.Table.from_batches([run]), rows)


def _iter_cell_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[list[int], bool, pa.RecordBatch]]:
    """Yield ``(cell_key, is_query, records)`` for each contiguous run of rows or queries in the same cell."""
    for batch in batches:
        *cell_keys, is_query = (
            batch[name].to_numpy(zero_copy_only=False) for name in (*_CELL, "_asks")
        )
        for start, end in pairwise(
            [*np.flatnonzero(mark_run_starts(*cell_keys, is_query)), len(batch)]
        ):
            records = batch["_query" if is_query[start] else "_row"][start:end]
            yield [key[start] for key in cell_keys], is_query[
                start
            ], pa.RecordBatch.from_struct_array(records)


def _assign_bundles(
    rows: DataFrame, queries: DataFrame, within: str, span: int | None
) -> tuple[DataFrame, DataFrame]:
    """Add each row's bundle as ``_grid``, and explode each query into one record per bundle with its groups there.

    Groups in the same ``span``-sized range share a ``_family``, which is one bundle unless it has too many rows.
    """

    def family_sql(group: str) -> str:
        return f"{group} DIV {span}" if span else "0L"

    def grid_sql(group: str) -> str:
        return f"xxhash64(_family, pmod(xxhash64({group}), coalesce(_bundles, 1))) & {MAX_GRIDS - 1}"

    def explode_by_key(
        query_df: DataFrame, key_sql: Callable[[str], str], key_col: str
    ) -> DataFrame:
        exploded_keys = f"explode(array_distinct(transform({group_col}, each -> {key_sql('each')}))) AS {key_col}"
        groups_for_key = F.expr(
            f"filter({group_col}, each -> ({key_sql('each')}) = {key_col})"
        )
        return query_df.selectExpr("*", exploded_keys).withColumn(
            within, groups_for_key
        )

    group_col = quoted(within)
    rows = rows.where(f"{group_col} IS NOT NULL").selectExpr(
        "*", f"{family_sql(group_col)} AS _family"
    )
    num_bundles = F.ceil(
        F.count("*") / (CELL_ROWS * BUNDLE_HEIGHT * _BUNDLE_FILL)
    ).alias("_bundles")
    large_families = F.broadcast(
        materialize(rows.groupBy("_family").agg(num_bundles).where("_bundles > 1"))
    )
    # Cast to the row-side type, because equal values of different types can hash differently.
    queries = queries.withColumn(
        within, F.col(group_col).cast(ArrayType(rows.schema[within].dataType))
    )
    rows = rows.join(large_families, "_family", "left").selectExpr(
        "*", f"{grid_sql(group_col)} AS _grid"
    )
    queries = explode_by_key(
        explode_by_key(queries, family_sql, "_family").join(
            large_families, "_family", "left"
        ),
        grid_sql,
        "_grid",
    )
    return rows.drop("_family", "_bundles"), queries.drop("_family", "_bundles")


def _assign_group_grids(
    rows: DataFrame, queries: DataFrame, within: str, outline: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add each group's ``_grid`` and grid shape to both sides, dropping grids that appear on only one side."""
    # Cast to the row-side type, because equal values of different types can hash differently.
    queries = queries.withColumn(
        within, F.col(within).cast(rows.schema[within].dataType)
    ).dropna(subset=within)
    grid_sql = f"xxhash64({quoted(within)}) & {MAX_GRIDS - 1} AS _grid"
    rows = rows.selectExpr("*", grid_sql)
    queries = queries.selectExpr("*", grid_sql)
    shapes = F.broadcast(
        _compute_grid_shapes(
            outline.selectExpr(grid_sql), queries, CELL_ROWS, CELL_QUERIES
        ).drop("_rows", "_queries")
    )
    return rows.join(shapes, "_grid"), queries.join(shapes, "_grid")


def _assign_single_grid(
    rows: DataFrame, queries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    rows = rows.selectExpr("*", "0 AS _grid")
    queries = queries.selectExpr("*", "0 AS _grid")
    shape = (
        _compute_grid_shapes(rows, queries, CELL_ROWS, CELL_QUERIES)
        .select("_height", "_width")
        .first()
    )
    if shape is None:
        rows, queries = rows.limit(0), queries.limit(0)
    height, width = shape or (1, 1)
    shape_exprs = f"{height}L AS _height", f"{width}L AS _width"
    return rows.selectExpr("*", *shape_exprs), queries.selectExpr("*", *shape_exprs)


def _compute_grid_shapes(
    rows: DataFrame, queries: DataFrame, rows_per_cell: int, queries_per_cell: int
) -> DataFrame:
    """Compute each grid's size in cells: ``_height`` from its ``_rows`` count and ``_width`` from its ``_queries``."""
    combined = rows.selectExpr("_grid", "true AS is_row").union(
        queries.selectExpr("_grid", "false")
    )
    counts = F.expr("count_if(is_row) AS _rows"), F.expr(
        "count_if(NOT is_row) AS _queries"
    )
    shape_exprs = (
        f"ceil(_rows / {rows_per_cell}) AS _height",
        f"ceil(_queries / {queries_per_cell}) AS _width",
    )
    return (
        combined.groupBy("_grid")
        .agg(*counts)
        .selectExpr("*", *shape_exprs)
        .where("_height > 0 AND _width > 0")
    )


def _replicate_to_cells(
    rows: DataFrame, queries: DataFrame, search: BlockSearch
) -> tuple[DataFrame, DataFrame]:
    """Replicate each row across one grid row and each query down one grid column, so each pair shares one cell."""

    def assign_cells(side: DataFrame, y: str, x: str) -> DataFrame:
        return side.selectExpr("* EXCEPT (_height, _width)", f"{y} AS _y", f"{x} AS _x")

    row_hash, query_hash = (
        f"xxhash64({', '.join(map(quoted, cols))})"
        for cols in (search.tie_break, search.query_columns)
    )
    return (
        assign_cells(
            rows, y=f"pmod({row_hash}, _height)", x="explode(sequence(0L, _width - 1))"
        ),
        assign_cells(
            queries,
            y="explode(sequence(0L, _height - 1))",
            x=f"pmod({query_hash}, _width)",
        ),
    )


def _group_by_cell(side: DataFrame) -> GroupedData:
    """Group one side by cell. Columns are re-aliased to avoid ambiguity when both sides derive from one DataFrame."""
    return (
        side.toDF(*side.columns)
        .repartition(cpu_bound_partition_count(side.sparkSession), *_CELL)
        .groupBy(*_CELL)
    )
