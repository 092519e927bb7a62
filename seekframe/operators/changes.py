"""Update, delete and merge as pure transforms from a table's rows to change records.

A change record has the table's columns plus ``_change``. Unchanged rows produce no record, so
their wide columns are neither read nor shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seekframe.columns import (
    CHANGE,
    DELETED,
    INSERTED,
    ROW_ID,
    UPDATED,
    quoted,
    require_columns,
)
from seekframe.errors import DuplicateKeyError
from seekframe.functions.predicates import get_referenced_columns
from seekframe.operators.ranking import first_per_key
from seekframe.operators.sieve import prefilter_by_keys
from seekframe.operators.skew import SALT, filter_by_keys, salt_join_inputs
from seekframe.session import estimated_bytes, fits_broadcast, materialize

FEW_KEYS_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class MergeRules:
    """Configuration for a merge. Keys are compared exactly, and null keys never match.

    Attributes:
        on: The join key columns.
        update_matched: Whether to update matched rows with the source values, or a SQL condition
            over ``source`` and ``target`` that selects the rows to update.
        insert_unmatched: Whether to insert unmatched source rows.
        delete_missing: Whether to delete target rows missing from the source, or a SQL condition
            over the target columns that selects which of them to delete.
        sequence: Source columns that order rows with the same key, nulls first. If empty, the
            merge is strict and rejects a source with duplicate keys.
        keep: Whether to keep the ``first`` or the ``last`` row in that order.
    """

    on: Sequence[str]
    update_matched: bool | str = True
    insert_unmatched: bool = True
    delete_missing: bool | str = False
    sequence: Sequence[str] = ()
    keep: Literal["first", "last"] = "last"

    def __post_init__(self) -> None:
        if not self.on or isinstance(self.on, str):
            raise ValueError("a merge needs a list of one or more key columns")
        if not (self.update_matched or self.insert_unmatched or self.delete_missing):
            raise ValueError("a merge must update, insert or delete")
        if self.keep not in ("first", "last"):
            raise ValueError(f"keep must be 'first' or 'last', not {self.keep!r}")


def _condition_sql(rule: bool | str) -> str:
    return "true" if rule is True else rule


def build_update_changes(
    rows: DataFrame, assignments: Mapping[str, Column]
) -> DataFrame:
    """Build update records for all ``rows``. Every assignment is evaluated against the original row."""
    require_columns(assignments, [name for name in rows.columns if name != ROW_ID])
    cast_assignments = {
        name: value.cast(rows.schema[name].dataType)
        for name, value in assignments.items()
    }
    return rows.withColumns(cast_assignments | {CHANGE: F.lit(UPDATED)})


def deletions(rows: DataFrame) -> DataFrame:
    """Build delete records for all ``rows``, populating only their row ids."""
    return _build_change_records(rows, [ROW_ID], rows.schema, DELETED)


def _build_change_records(
    rows: DataFrame, columns: Sequence[str], schema: StructType, change_type: str
) -> DataFrame:
    """Build change records from the given ``columns`` of ``rows``, filling the rest of ``schema`` with nulls."""
    select_exprs = [
        (
            quoted(f.name)
            if f.name in columns
            else f"CAST(NULL AS {f.dataType.simpleString()}) AS {quoted(f.name)}"
        )
        for f in schema
    ]
    return rows.selectExpr(*select_exprs, f"'{change_type}' AS {CHANGE}")


def anti_join_stored(
    rows: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose key is not in ``stored_df``.

    Unless the stored keys are small, they are deduplicated map-side, so a hot key is shuffled once per task. Before
    that they are narrowed to the incoming keys: by a broadcast semi join if those fit, otherwise by a prefilter.
    """
    key_columns = list(map(quoted, keys))
    stored_keys = stored_df.select(*key_columns)
    new_keys = rows.select(*key_columns)
    if estimated_bytes(stored_keys) > FEW_KEYS_BYTES:
        stored_keys = (
            stored_keys.join(F.broadcast(new_keys), list(keys), "left_semi")
            if fits_broadcast(new_keys)
            else prefilter_by_keys(stored_keys, new_keys)
        )
        stored_keys = stored_keys.distinct()
    return rows.join(stored_keys, list(keys), "left_anti").selectExpr(
        *map(quoted, rows.columns)
    )


def deduplicate_source(source: DataFrame, rules: MergeRules) -> DataFrame:
    """Return one source row per key. Null keys never match each other, so rows with a null key are all kept."""
    require_columns([*rules.on, *rules.sequence], source.columns)
    if not rules.sequence:
        duplicate = find_duplicate_keys(source, rules.on).first()
        if duplicate is not None:
            raise DuplicateKeyError(
                f"the source holds a key more than once: {duplicate.asDict()}"
            )
        return source
    has_null_key = " OR ".join(f"{quoted(key)} IS NULL" for key in rules.on)
    sequence = list(map(quoted, rules.sequence))
    tagged_df = source.selectExpr(
        "*", f"if({has_null_key}, struct({', '.join(sequence)}), NULL) AS _apart"
    )
    order = list(map(F.desc if rules.keep == "last" else F.asc, sequence))
    return first_per_key(tagged_df, [*rules.on, "_apart"], order).drop("_apart")


def build_merge_changes(
    target: DataFrame, source: DataFrame, rules: MergeRules
) -> DataFrame:
    """Build the change records that merge ``source``, which must have unique keys, into ``target``.

    Target rows that share a key are evaluated independently and keep their row ids. Columns missing from
    the source are unchanged in updated rows and null in inserted rows. The target is matched once, reading
    only the required columns, and both updates and inserts are derived from the materialized matches.
    """
    source_columns = [name for name in source.columns if name != ROW_ID]
    keys = list(map(quoted, rules.on))
    require_columns(rules.on, source_columns)
    require_columns(source_columns, target.columns)

    change_dfs, existing_df = [], target
    if rules.update_matched:
        condition = _condition_sql(rules.update_matched)
        referenced = {
            part
            for name in get_referenced_columns(target.sparkSession, condition)
            for part in name.split(".")
        }
        required = [
            n
            for n in target.columns
            if n in rules.on
            or n not in source_columns
            or n.lower() in referenced
            or "." in n
        ]
        existing_df = materialize(
            filter_by_keys(
                target.select(*map(quoted, required)), source.select(*keys), "left_semi"
            )
        )
        # With a plain "=", Spark would add null checks to the source here and shuffle it again for the inserts.
        join_condition = " AND ".join(
            f"target.{key} <=> source.{key}" for key in [*keys, SALT]
        )
        salted_target, salted_source = salt_join_inputs(
            existing_df, source, rules.on, [ROW_ID]
        )
        matched_df = salted_target.alias("target").join(
            salted_source.alias("source"), F.expr(join_condition)
        )
        select_exprs = [
            f"{'source' if name in source_columns else 'target'}.{quoted(name)}"
            for name in target.columns
        ]
        change_dfs.append(
            matched_df.where(condition).selectExpr(
                *select_exprs, f"'{UPDATED}' AS {CHANGE}"
            )
        )
    if rules.insert_unmatched:
        change_dfs.append(
            _build_change_records(
                anti_join_stored(source, existing_df, rules.on),
                source_columns,
                target.schema,
                INSERTED,
            )
        )
    if rules.delete_missing:
        delete_candidates = target.alias("target").where(
            _condition_sql(rules.delete_missing)
        )
        change_dfs.append(
            deletions(
                filter_by_keys(delete_candidates, source.select(*keys), "left_anti")
            )
        )
    return reduce(DataFrame.unionByName, change_dfs)


def mirror_changes(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    scope: Sequence[str],
    spared: DataFrame | None = None,
) -> DataFrame:
    """Build the change records that sync groups of ``target`` rows, such as tenants, with ``source``.

    This is an upsert that also deletes rows missing from ``source``. Deletes are limited to the ``scope``
    values present in ``source``, and keys listed in ``spared`` are never deleted.
    """
    retained_keys = (
        source.select(*on)
        if spared is None
        else source.select(*on).union(spared.select(*on))
    )
    in_scope_df = filter_by_keys(target, source.select(*scope).distinct(), "left_semi")
    missing_df = filter_by_keys(in_scope_df, retained_keys, "left_anti")
    return build_merge_changes(target, source, MergeRules(on)).unionByName(
        deletions(missing_df)
    )


def find_duplicate_keys(
    source: DataFrame, keys: Sequence[str], identity: str | None = None
) -> DataFrame:
    """Return the non-null keys that occur more than once in ``source``, with their count as ``source_rows``.

    Rows with the same key and ``identity`` are treated as redeliveries and counted once. The minimum and
    maximum identity values are reported as ``first_<identity>`` and ``last_<identity>``.
    """
    key_columns = list(map(quoted, keys))
    keyed_df = source.dropna(subset=key_columns)
    aggregations = [F.expr("count(*) AS source_rows")]
    if identity:
        keyed_df = keyed_df.select(*key_columns, identity).distinct()
        aggregations += [
            F.min(identity).alias(f"first_{identity}"),
            F.max(identity).alias(f"last_{identity}"),
        ]
    return keyed_df.groupBy(*key_columns).agg(*aggregations).where("source_rows > 1")
