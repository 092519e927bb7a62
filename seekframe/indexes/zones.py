"""Finding the buckets of an ordered index that a value or a range falls into, by joins with a stored tree of zones.

A *zone* is the least and greatest value of a bucket. Consecutive zones are summed up by wider ones, level by level. A
probe starts at the top and is joined only with the children of the zones that it overlaps, so among 100,000 buckets a
value meets about 150 zones.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seekframe.columns import quoted
from seekframe.indexes.base import BUCKET
from seekframe.operators.skew import salted_join
from seekframe.session import fits_broadcast

# Each zone has at most 2 ** FAN_OUT_BITS children.
FAN_OUT_BITS = 6
LEAST, GREATEST = "_least", "_greatest"


def _count_levels(num_buckets: int) -> int:
    return max(1, math.ceil((num_buckets - 1).bit_length() / FAN_OUT_BITS))


def build_zone_tree(
    entries: DataFrame, column: str, first_bucket: int, num_buckets: int
) -> DataFrame:
    """Build the zone tree for entries range-partitioned by ``column`` into at most ``num_buckets`` buckets.

    Bucket ids start at ``first_bucket``. A zone and its ``_parent`` are each identified by the first bucket they cover.
    """

    def ancestor_expr(level: str) -> str:
        bits = f"{FAN_OUT_BITS} * ({level})"
        return f"{first_bucket} + shiftleft(shiftright({BUCKET} - {first_bucket}, {bits}), {bits})"

    leaves = entries.groupBy(BUCKET).agg(
        F.min(column).alias(LEAST), F.max(column).alias(GREATEST)
    )
    with_levels = leaves.selectExpr(
        "*", f"explode(sequence(0, {_count_levels(num_buckets) - 1})) AS _level"
    )
    with_ids = with_levels.selectExpr(
        "*",
        f"{ancestor_expr('_level + 1')} AS _parent",
        f"{ancestor_expr('_level')} AS _zone",
    )
    return with_ids.groupBy("_level", "_parent", "_zone").agg(
        F.min(LEAST).alias(LEAST), F.max(GREATEST).alias(GREATEST)
    )


@dataclass(frozen=True)
class ZoneTrees:
    """The stored ``zones`` of one or more trees, each covering at most ``buckets`` buckets from an id in ``firsts``."""

    zones: DataFrame
    firsts: Sequence[int]
    buckets: int

    def descend(self, probes: DataFrame, overlap_predicate: str) -> DataFrame:
        """Return each probe with every ``bucket`` whose zone it overlaps.

        ``overlap_predicate`` is a SQL expression over the probe's columns, ``_least`` and ``_greatest``.
        """
        columns = list(map(quoted, probes.columns))
        frontier = probes.selectExpr(
            "*", f"explode(array({', '.join(map(str, self.firsts))})) AS _parent"
        )
        for level in reversed(range(_count_levels(self.buckets))):
            frontier = (
                self._with_children(frontier, level)
                .where(overlap_predicate)
                .selectExpr(*columns, "_zone AS _parent")
            )
        return frontier.withColumnRenamed("_parent", BUCKET)

    def _with_children(self, frontier: DataFrame, level: int) -> DataFrame:
        children = self.zones.where(f"_level = {level}")
        if self._are_few:
            return frontier.join(F.broadcast(children), "_parent")
        return salted_join(frontier, children, ["_parent"], frontier.columns)

    @cached_property
    def _are_few(self) -> bool:
        return fits_broadcast(self.zones)
