"""Exact-distance rescoring of candidates, fetching only the stored vectors they reference."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seekframe.columns import DISTANCE, ROW_ID, quoted
from seekframe.functions.vectors import distance
from seekframe.operators.knn import NEAREST_FIRST, VectorSpace
from seekframe.operators.lookup import Fetchable, fetch
from seekframe.operators.queries import QueryBatch
from seekframe.operators.skew import SALT, salt_join_inputs
from seekframe.session import materialize


def with_exact_distance(
    candidates: DataFrame, rows: Fetchable, queries: QueryBatch, space: VectorSpace
) -> DataFrame:
    """Replace the approximate ``_distance`` of materialized candidates with the exact distance to the stored vector."""
    query_vectors_df = queries.frame.selectExpr(
        *queries.keys, f"{quoted(queries.vector)} AS _asked"
    )
    exact_distance = distance("_asked", "_held", space.metric)
    return (
        fetch(candidates, rows, [space.column])
        .withColumnRenamed(space.column, "_held")
        .join(query_vectors_df, list(queries.keys))
        .withColumn(
            DISTANCE,
            (
                exact_distance
                if space.decimals is None
                else F.round(exact_distance, space.decimals)
            ),
        )
        .drop("_asked", "_held")
    )


def rescore(
    candidates: DataFrame, rows: Fetchable, queries: QueryBatch, space: VectorSpace
) -> DataFrame:
    """Rank any retriever's ``candidates`` by exact distance, returning keys, ``row_id``, ``_distance`` and ``rank``.

    Candidates are deduplicated on the query keys and ``row_id``. A candidate is dropped if its query or row is
    missing or has no valid vector. Queries with a large share of the candidates are salted across many tasks.
    Per-query limits apply. Filtered queries are rejected, since filtering is the retriever's responsibility.
    """
    if queries.is_filtered:
        raise ValueError(
            "rescoring applies no filters; filter the candidates or the rows instead"
        )
    queries, keys = queries.where(space.usable(queries.vector)), list(queries.keys)
    pairs_df = materialize(candidates.select(*keys, ROW_ID).dropna().distinct())
    pairs_df, queries_df = (
        df.withColumnRenamed(SALT, "_share")
        for df in salt_join_inputs(pairs_df, queries.frame, keys, [ROW_ID])
    )

    def read_valid_rows(lookup_df: DataFrame | None) -> DataFrame:
        return (rows if isinstance(rows, DataFrame) else rows(lookup_df)).where(
            space.usable()
        )

    scored_df = with_exact_distance(
        pairs_df,
        read_valid_rows,
        replace(queries, frame=queries_df, keys=[*keys, "_share"]),
        space,
    )
    return queries.best_of(scored_df.select(*keys, ROW_ID, DISTANCE), NEAREST_FIRST)
