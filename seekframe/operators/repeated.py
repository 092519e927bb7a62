"""Deduplication of identical queries. A few popular queries typically make up much of a query log."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from seekframe.columns import quoted
from seekframe.operators.queries import QueryBatch
from seekframe.operators.ranking import first_per_key
from seekframe.operators.skew import salted_join
from seekframe.session import materialize

FINGERPRINT_COLUMNS = ["_print_1", "_print_2"]


def with_fingerprint(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a 128-bit hash of ``columns``, which is far cheaper to sort and join on than the original values."""
    hash_inputs = []
    for name in columns:
        # Spark's hash skips nulls, so hash a null flag or the array size as well.
        is_array = isinstance(rows.schema[name].dataType, ArrayType)
        hash_inputs += [
            quoted(name),
            (
                f"coalesce(array_size({quoted(name)}), -1)"
                if is_array
                else f"{quoted(name)} IS NULL"
            ),
        ]
    hash_exprs = [
        f"xxhash64({seed}, {', '.join(hash_inputs)}) AS {name}"
        for seed, name in enumerate(FINGERPRINT_COLUMNS)
    ]
    return rows.selectExpr("*", *hash_exprs)


def search_deduplicated(
    queries: QueryBatch,
    input_cols: Sequence[str],
    search: Callable[[QueryBatch], DataFrame],
) -> DataFrame:
    """Run ``search`` on the queries deduplicated by ``input_cols``, filter values and limit.

    Hits are joined back to every original query's keys. Rows with equal keys are assumed to be duplicates and get
    one set of hits.
    """
    option_cols = [
        name for name in (queries.within, queries.limit) if isinstance(name, str)
    ]
    filter_cols = [
        name for condition in queries.conditions for name in condition.query_columns
    ]
    columns = list(dict.fromkeys([*input_cols, *option_cols, *filter_cols]))
    hashed_df = with_fingerprint(queries.frame, columns)
    distinct_df = first_per_key(
        hashed_df.select(*FINGERPRINT_COLUMNS, *map(quoted, columns)),
        FINGERPRINT_COLUMNS,
        FINGERPRINT_COLUMNS,
    )
    hits = search(
        replace(queries, frame=materialize(distinct_df), keys=FINGERPRINT_COLUMNS)
    )
    key_mapping_df = hashed_df.select(*queries.keys, *FINGERPRINT_COLUMNS).distinct()
    return salted_join(key_mapping_df, hits, FINGERPRINT_COLUMNS, queries.keys).drop(
        *FINGERPRINT_COLUMNS
    )
