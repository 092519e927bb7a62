"""Concatenation of tables with different schemas."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame

from seekframe.columns import ROW_ID, quoted, require_columns
from seekframe.operators.changes import anti_join_stored
from seekframe.operators.ranking import first_per_key


def concatenate(
    tables: Sequence[DataFrame], deduplicate: bool = False, order: Sequence[str] = ()
) -> DataFrame:
    """Union ``tables`` on their common columns, in the first table's column order.

    With ``deduplicate``, a row id found in several tables keeps the whole row from the earliest one. If
    a table may itself contain duplicate row ids, pass the ``order`` columns that determine which row is first.
    A single table is returned unchanged.
    """
    if not tables:
        raise ValueError("there are no tables to concatenate")
    if len(tables) == 1:
        return tables[0]
    common_names = set.intersection(*(set(table.columns) for table in tables))
    common_columns = [
        quoted(name) for name in tables[0].columns if name in common_names
    ]
    dfs = [table.select(*common_columns) for table in tables]
    if deduplicate:
        require_columns([ROW_ID, *order], common_names)
        # The anti join reads only the row ids of earlier tables, so the first table is never shuffled in full.
        cumulative_ids = accumulate((df.select(ROW_ID) for df in dfs), DataFrame.union)
        dfs = [
            dfs[0],
            *(
                anti_join_stored(df, seen_ids, [ROW_ID])
                for df, seen_ids in zip(dfs[1:], cumulative_ids)
            ),
        ]
        if order:
            dfs = [first_per_key(df, [ROW_ID], order) for df in dfs]
    return reduce(DataFrame.union, dfs)
