"""Exact vector searches over rows filtered by label or by point in time."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seekframe.columns import DISTANCE, ROW_ID, quoted
from seekframe.indexes.scalar import VALUE, LabelListIndex, distinct_labels
from seekframe.operators.history import COPIES, VALID_FROM, ValidAt
from seekframe.operators.knn import NEAREST_FIRST, VectorSpace, nearest_neighbours
from seekframe.operators.lookup import LookupValues
from seekframe.operators.queries import QueryBatch


def nearest_with_any_label(
    index: LabelListIndex, queries: QueryBatch, labels_column: str, space: VectorSpace
) -> DataFrame:
    """Return each query's nearest neighbours among the rows that have any label in its ``labels_column``.

    Each query is searched once per label, over the rows that the index lists for that label. The
    results are then merged, since the overall top k is a subset of the per-label top k results.
    """
    if queries.within:
        raise ValueError(
            "a label search is grouped by label; give other equalities as conditions"
        )
    exploded_queries = queries.frame.withColumn(
        "_label", F.expr(f"explode({distinct_labels(labels_column)})")
    )
    label_entries = index.entries(
        LookupValues(exploded_queries.select("_label"))
    ).selectExpr(ROW_ID, f"{VALUE} AS _label")
    candidates = index.table_rows().join(label_entries, ROW_ID)
    label_queries = replace(
        queries, frame=exploded_queries, keys=[*queries.keys, "_label"], within="_label"
    )
    hits = (
        nearest_neighbours(candidates, label_queries, space)
        .select(*queries.keys, ROW_ID, DISTANCE)
        .distinct()
    )
    return queries.best_of(hits, NEAREST_FIRST)


def nearest_as_of(
    history: DataFrame,
    queries: QueryBatch,
    time_column: str,
    key: str,
    space: VectorSpace,
) -> DataFrame:
    """Return each query's nearest neighbours in the table as of the time in its ``time_column``.

    ``history`` comes from ``build_upsert_history``. Hits have the query's keys, the row's ``key``,
    ``_distance`` and ``rank``; ties are broken by ascending key.
    """
    as_of_queries = replace(
        queries, conditions=[*queries.conditions, ValidAt(time_column)]
    )
    version_hits = nearest_neighbours(
        history,
        as_of_queries,
        space,
        tie_break=[key, ROW_ID, VALID_FROM],
        carry=[COPIES],
    )
    explode_copies = f"explode(sequence(1, least({COPIES}, {queries.largest_limit() or COPIES}))) AS _copy"
    hits = version_hits.selectExpr(
        *queries.keys, quoted(key), DISTANCE, explode_copies
    ).drop("_copy")
    return queries.best_of(hits, [DISTANCE, key])
