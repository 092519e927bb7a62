"""Report what each filter in a cleaning pipeline removes, for every possible filter order.

The corpus is scanned once. Each document gets a bitmask of the filters it fails, and Spark counts documents by part
and mask. The surviving documents depend only on the set of filters applied so far, so enumerating all subsets gives
the survivor counts for every prefix of every order. The effect of a step is the difference between two such counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seekframe.llm.batches import (
    Columns,
    store,
    text_bytes,
    temp_column_name,
    with_computed_columns,
)
from seekframe.llm.ragged import Ragged
from seekframe.llm.text_statistics import count_distinct_words
from seekframe.llm.words import byte_class, in_byte_class, split_words
from seekframe.operators.skew import salted_join

# Capped because n filters have n! orders, and each part's report is built in a single task.
MAX_FILTERS = 8

_CHARACTER_STARTS = byte_class(rb"[^\x80-\xBF]")
_CAPITALS = byte_class(rb"[A-Z]")
_SYMBOLS = byte_class(rb"[#$%&*|]")
_SIGNALS_SCHEMA = "n_words long, n_distinct_words long, n_code_points long, n_capitals long, n_symbols long"


def _compute_signals(texts: Ragged) -> Columns:
    words = split_words(texts, lower=False)
    return {
        "n_words": words.ids.lengths,
        "n_distinct_words": count_distinct_words(words),
        "n_code_points": texts.sums(in_byte_class(texts.values, _CHARACTER_STARTS)),
        "n_capitals": texts.sums(in_byte_class(texts.values, _CAPITALS)),
        "n_symbols": texts.sums(in_byte_class(texts.values, _SYMBOLS)),
    }


def compute_filter_signals(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with the quality signals that cleaning filters commonly use, to avoid shuffling the text.

    Adds ``n_words`` and ``n_distinct_words`` (split on ASCII whitespace, case-sensitive), ``n_code_points``,
    ``n_capitals`` (A-Z), ``n_symbols`` (any of ``#$%&*|``), and ``is_copy``: whether a row with a smaller ``doc_id``
    has the same text. Null and empty texts are treated as equal. Rows with the same ID are not copies of each other,
    and a null ID is neither smaller nor greater than any other.
    """
    digest_col = temp_column_name()
    min_id_col = temp_column_name()
    hashed_df = docs.withColumn(digest_col, F.unhex(F.sha2(text_bytes(), 256)))
    signals_df = store(
        with_computed_columns(
            hashed_df, text_bytes(), _SIGNALS_SCHEMA, lambda: _compute_signals
        ).drop("text")
    )
    id_ranges_df = signals_df.groupBy(digest_col).agg(
        F.min("doc_id").alias(min_id_col), F.max("doc_id").alias("last")
    )
    duplicates_df = id_ranges_df.where(F.col(min_id_col) < F.col("last")).drop("last")
    is_copy = (F.col("doc_id") > F.col(min_id_col)).eqNullSafe(True)
    return (
        salted_join(signals_df, duplicates_df, [digest_col], ["doc_id"], "left")
        .withColumn("is_copy", is_copy)
        .drop(digest_col, min_id_col)
    )


def count_survivors_by_subset(
    masks: np.ndarray, counts: np.ndarray, num_filters: int
) -> np.ndarray:
    """For each filter subset, indexed by bitmask, sum the ``counts`` of the groups that pass all its filters.

    Subsets are visited in Gray code order, so each step toggles one filter. Each group tracks how many active filters
    it fails. It is subtracted from the running total when that number becomes nonzero, and added back when it returns
    to zero.
    """
    subset_counts = np.empty((1 << num_filters, counts.shape[1]), np.int64)
    active_mask = 0
    failures = np.zeros(len(masks), np.int64)
    survivors = counts.sum(axis=0)
    subset_counts[active_mask] = survivors
    for step in range(1, len(subset_counts)):
        toggled_bit = step & -step
        active_mask ^= toggled_bit
        is_affected = masks & toggled_bit > 0
        if active_mask & toggled_bit:
            survivors -= counts[is_affected & (failures == 0)].sum(axis=0)
            failures += is_affected
        else:
            failures -= is_affected
            survivors += counts[is_affected & (failures == 0)].sum(axis=0)
        subset_counts[active_mask] = survivors
    return subset_counts


def _build_part_report(
    names: Sequence[str], watched: Sequence[str], cells: pa.Table
) -> pa.Table:
    """Build one part's report, with a row for each step of each filter order.

    ``cells`` has one row per mask. The first element of ``tallies`` is the total document count for that mask.
    """
    counts = np.array(cells["tallies"].to_pylist())
    survivors = count_survivors_by_subset(cells["mask"].to_numpy(), counts, len(names))
    orders = np.array(list(permutations(range(len(names)))))
    step_bit = 1 << orders.ravel()
    prefix_mask = np.cumsum(1 << orders, axis=1).ravel()
    full_mask = len(survivors) - 1
    doc_counts, (removed, *watched_removed) = (
        survivors[:, 0],
        (survivors[prefix_mask ^ step_bit] - survivors[prefix_mask]).T,
    )
    shapley = np.zeros(len(names), np.int64)
    np.add.at(shapley, orders.ravel(), removed)
    separator = "" if all(len(name) == 1 for name in names) else ","
    return pa.table(
        {
            "part": pa.repeat(cells["part"][0], orders.size),
            "filter_order": np.repeat(
                list(map(separator.join, permutations(names))), len(names)
            ),
            "step": np.tile(np.arange(1, len(names) + 1, dtype=np.int32), len(orders)),
            "kept": doc_counts[prefix_mask],
            "removed": removed,
            "redundant": doc_counts[0] - doc_counts[step_bit] - removed,
            "unique_fails": doc_counts[full_mask ^ step_bit] - doc_counts[full_mask],
            **dict(zip(watched, watched_removed, strict=True)),
            "shapley": shapley[orders.ravel()],
        }
    )


def audit_filters(
    rows: DataFrame,
    fail_conditions: Mapping[str, Column],
    part: Column,
    watched: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and 1-based ``step``, including rows with zero counts.

    ``fail_conditions`` maps each filter name to the condition under which it removes a row; a null condition keeps the
    row. ``filter_order`` lists the filter names, comma-separated unless all are single characters. A null part becomes
    the empty string, duplicate rows are counted separately, and empty input gives an empty report. The counts are:

    * ``kept``: rows remaining after the step; ``removed``: rows removed by it;
    * ``redundant``: rows that fail this filter but were already removed; ``unique_fails``: rows that fail only this one;
    * one column per name in ``watched``: removed rows that match its condition;
    * ``shapley``: rows removed by the filter summed over all orders, i.e. its Shapley value times the number of orders.
    """
    watched = watched or {}
    if not 1 <= len(fail_conditions) <= MAX_FILTERS:
        raise ValueError(
            f"an audit takes 1 to {MAX_FILTERS} filters, not {len(fail_conditions)}"
        )
    mask = sum(
        F.when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(fail_conditions.values())
    )
    grouped = rows.groupBy(
        F.coalesce(part.cast("string"), F.lit("")).alias("part"), mask.alias("mask")
    )
    mask_counts_df = grouped.agg(
        F.array(F.count("*"), *map(F.count_if, watched.values())).alias("tallies")
    )
    count_cols = ["kept", "removed", "redundant", "unique_fails", *watched, "shapley"]
    schema = ", ".join(
        [
            "part string, filter_order string, step int",
            *(f"{name} long" for name in count_cols),
        ]
    )
    build_report = partial(_build_part_report, list(fail_conditions), list(watched))
    return mask_counts_df.groupBy("part").applyInArrow(
        lambda table: build_report(table), schema
    )
