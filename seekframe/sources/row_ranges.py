"""Point lookups by row id, using predicate pushdown to avoid full file scans.

Files are sorted by row id and split into small pages, for which Parquet stores min/max statistics. A filter on id
ranges therefore skips all other row groups and pages, in every column. A long ``IN`` list does not: Parquet checks only
its min and max values. A single filter for all ids would be too large to plan, so files are read in groups, each
filtered by the ranges for its own files.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seekframe.columns import ROW_ID

# Rows per Parquet page: the minimum that a lookup reads from a column for each requested row.
PAGE_ROWS = 256
RANGES_PER_READ = 128
MAX_READS = 256


class FileRowIdStats(NamedTuple):
    """A file's minimum row id, maximum row id and row count."""

    least: int
    greatest: int
    rows: int


@dataclass
class ReadPlan:
    """File indices and the inclusive id ``ranges`` to read from them. With no ranges, the files are read in full."""

    files: list[int] = field(default_factory=list)
    ranges: list[tuple[int, int]] = field(default_factory=list)

    def narrow(self, records: DataFrame) -> DataFrame:
        """Push the id range filters down into a scan of the files."""
        if not self.ranges:
            return records
        predicates = [
            (
                f"{ROW_ID} = {low}L"
                if low == high
                else f"({ROW_ID} >= {low}L AND {ROW_ID} <= {high}L)"
            )
            for low, high in self.ranges
        ]
        # Redefining the column stops Spark from propagating every read's range filters to the other side of a join.
        return records.where(" OR ".join(predicates)).withColumn(
            ROW_ID, F.expr(f"{ROW_ID} | 0")
        )


def plan_reads(
    file_stats: Sequence[FileRowIdStats], row_ids: np.ndarray
) -> list[ReadPlan]:
    """Plan reads that cover ``row_ids`` (sorted ascending). Each file that may contain one is in exactly one plan.

    Files with the lowest fraction of requested rows benefit most, so they are assigned ranges first. Files left
    after ``MAX_READS`` is reached, or with a requested row on most pages, are read in full.
    """
    min_ids, max_ids, row_counts = np.array(file_stats, np.int64).reshape(-1, 3).T
    starts = np.searchsorted(row_ids, min_ids)
    ends = np.searchsorted(row_ids, max_ids, "right")
    candidates = np.flatnonzero(starts < ends)
    range_scans, full_scan = [ReadPlan()], ReadPlan()
    for file_idx in candidates[
        np.argsort((ends - starts)[candidates] / row_counts[candidates], kind="stable")
    ].tolist():
        ranges = _ranges(
            row_ids[starts[file_idx] : ends[file_idx]], row_counts[file_idx]
        )
        if len(range_scans[-1].ranges) + len(ranges) > RANGES_PER_READ:
            range_scans.append(ReadPlan())
        if ranges and len(range_scans) <= MAX_READS:
            range_scans[-1].files.append(file_idx)
            range_scans[-1].ranges += ranges
        else:
            full_scan.files.append(file_idx)
    return [plan for plan in (*range_scans, full_scan) if plan.files]


def _ranges(ids: np.ndarray, rows: int) -> list[tuple[int, int]]:
    """Split a file's requested ids into ranges at the largest gaps. Return no ranges if too little would be skipped."""
    gaps = np.diff(ids.view(np.uint64))
    large_gap_indices = np.flatnonzero(gaps > PAGE_ROWS)
    if (len(large_gap_indices) + 1) * PAGE_ROWS >= rows:
        return []
    split_points = np.sort(
        large_gap_indices[
            np.argsort(gaps[large_gap_indices])[::-1][: RANGES_PER_READ - 1]
        ]
    )
    return list(
        zip(
            ids[np.append(0, split_points + 1)].tolist(),
            ids[np.append(split_points, -1)].tolist(),
        )
    )
