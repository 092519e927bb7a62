"""Apply an ordered log of conditional edits without replaying it sequentially.

An edit targets rows by ``id``, applies only if their status is ``only_status`` (when given), and sets
their status, increments their views or deletes them. The outcome of a sequence of edits depends only
on the row's initial status. A sequence can therefore be summarized as one *effect* per status that it
tests, plus a default for all others, and these summaries compose. They are combined by tree
aggregation over ``edit_id``, so a hot id with a third of the log is spread over many groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seekframe.columns import CHANGE, DELETED, REASON, ROW_ID, UPDATED
from seekframe.operators.lookup import with_columns
from seekframe.operators.skew import SALT, salt_join_inputs, salted_join

EDIT_KINDS = ("set_status", "add_views", "delete")
EDITS_APPLIED = "edits_applied"

# Each node of the aggregation tree merges at most 2 ** FAN_IN_BITS children.
FAN_IN_BITS = 12

# ``views`` stays null until views are added, because adding even 0 makes a null count non-null.
_EFFECT_TYPE = "struct<deleted: boolean, moved: boolean, status: string, views: bigint, applied: bigint>"


def _effect(
    deleted: str = "false",
    moved: str = "false",
    status: str = "NULL",
    views: str = "NULL",
    applied: str = "0",
) -> str:
    return f"CAST(struct({deleted}, {moved}, {status}, {views}, {applied}) AS {_EFFECT_TYPE})"


def _effect_for_status_sql(summary: str, status: str) -> str:
    """Return SQL that looks up the effect of ``summary`` for an initial ``status``. The first effect is the default."""
    return f"{summary}.effects[coalesce(int(array_position({summary}.tested, {status})), 0)]"


def _compose_effects_sql(first: str, second: str) -> str:
    """Return SQL for the effect of applying ``first`` and then ``second``."""
    composed = _effect(
        deleted=f"{second}.deleted",
        moved=f"{first}.moved OR {second}.moved",
        status=f"if({second}.moved, {second}.status, {first}.status)",
        views=f"coalesce({first}.views + {second}.views, {first}.views, {second}.views)",
        applied=f"{first}.applied + {second}.applied",
    )
    return f"if({first}.deleted, {first}, {composed})"


def split_unknown_edits(edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a log into edits of a known kind and rejected edits with a ``reason`` column."""
    is_known = f"coalesce(edit_kind IN {EDIT_KINDS}, false)"
    return edits.where(is_known), edits.where(f"NOT {is_known}").withColumn(
        REASON, F.lit("unknown edit_kind")
    )


def summarize_edits(edits: DataFrame) -> DataFrame:
    """Aggregate edits, which must be of known kinds, into one ``summary`` per ``id``. Redeliveries are deduplicated."""
    edit_effect = _effect(
        deleted="edit_kind = 'delete'",
        moved="edit_kind = 'set_status'",
        status="new_status",
        views="if(edit_kind = 'add_views', coalesce(view_delta, 0), NULL)",
        applied="int(edit_kind <> 'delete')",
    )
    effects = f"if(only_status IS NULL, array({edit_effect}), array({_effect()}, {edit_effect}))"
    nodes = edits.where("id IS NOT NULL").selectExpr(
        "id",
        "edit_id AS node",
        f"struct(array_compact(array(only_status)) AS tested, {effects} AS effects) AS summary",
    )

    min_node, max_node = edits.selectExpr(
        "coalesce(min(edit_id), 0)", "coalesce(max(edit_id), 0)"
    ).first()
    while max_node - min_node >= 2**FAN_IN_BITS:
        nodes = _merge_summaries(nodes, parent=f"shiftright(node, {FAN_IN_BITS})")
        min_node = min_node >> FAN_IN_BITS
        max_node = max_node >> FAN_IN_BITS
    return _merge_summaries(nodes, parent="0L").drop("node")


def _merge_summaries(nodes: DataFrame, parent: str) -> DataFrame:
    """Group nodes by ``id`` and ``parent``, and compose each group's summaries in node order."""
    # The single-element array only serves to bind the looked-up effect to a name.
    merge_step = f"transform(array({_effect_for_status_sql('child', 'so_far.status')}), next -> {_compose_effects_sql('so_far', 'next')})[0]"
    # A null status represents every status that is not tested.
    effects = f"""transform(concat(array(NULL), tested),
                            start -> aggregate(children, {_effect(status="start")}, (so_far, child) -> {merge_step}))"""
    summary = (
        f"if(size(children) = 1, children[0], struct(tested, {effects} AS effects))"
    )
    return (
        nodes.selectExpr("*", f"{parent} AS parent")
        .groupBy("id", "parent")
        .agg(
            F.expr("sort_array(collect_set(struct(node, summary))).summary AS children")
        )
        .selectExpr("*", "array_distinct(flatten(children.tested)) AS tested")
        .selectExpr("id", "parent AS node", f"{summary} AS summary")
    )


def build_edit_changes(
    rows: DataFrame, edits: DataFrame, with_unchanged: bool = False
) -> DataFrame:
    """Build change records equivalent to applying ``edits`` to ``rows`` sequentially in ``edit_id`` order.

    If the rows have an ``edits_applied`` column, it is incremented by the number of updates applied.
    ``with_unchanged`` also emits a record for each row that edits target but leave unchanged.
    """
    effects_df = (
        salted_join(
            rows.select(ROW_ID, "id", "status"),
            summarize_edits(edits),
            ["id"],
            [ROW_ID],
        )
        .selectExpr(ROW_ID, f"{_effect_for_status_sql('summary', 'status')} AS _effect")
        .where(f"{with_unchanged} OR _effect.deleted OR _effect.applied > 0")
    )
    affected_df = with_columns(
        effects_df, rows, [name for name in rows.columns if name != ROW_ID]
    )
    assignments = {
        "status": "if(_effect.moved, _effect.status, status)",
        "view_count": "coalesce(view_count + _effect.views, view_count, _effect.views)",
        CHANGE: f"if(_effect.deleted, '{DELETED}', '{UPDATED}')",
    }
    if EDITS_APPLIED in rows.columns:
        assignments[EDITS_APPLIED] = f"coalesce({EDITS_APPLIED}, 0) + _effect.applied"
    return affected_df.withColumns(
        {name: F.expr(value) for name, value in assignments.items()}
    ).drop("_effect")


def requested_for_deletion(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the rows that match a ``delete`` edit, based on their current status. Other edits are ignored."""
    delete_requests = (
        edits.where("edit_kind = 'delete'")
        .selectExpr("id", "only_status AS _only")
        .distinct()
    )
    salted_rows, salted_requests = salt_join_inputs(
        rows, delete_requests, ["id"], [ROW_ID]
    )
    join_condition = (
        f"id = _id AND {SALT} = _share AND (_only IS NULL OR _only = status)"
    )
    return salted_rows.join(
        salted_requests.toDF("_id", "_only", "_share"),
        F.expr(join_condition),
        "left_semi",
    ).drop(SALT)
