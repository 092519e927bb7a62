"""File-level change detection for incremental ingestion into a database."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seekframe.errors import NotFoundError
from seekframe.sources.commit_log import CommitLog
from seekframe.sources.files import Files
from seekframe.sources.snapshot import Batch
from seekframe.sources.store import FILE, is_file_in


@dataclass(frozen=True)
class InputSnapshot:
    """A point-in-time view of an input's files.

    Attributes:
        batch: Identifies this set of files. Its number increases only when the files change.
        rows: All rows of the input.
        fresh: Rows from files added or modified since the last successful ingestion.
        is_first: Whether this is the input's first snapshot, so no earlier snapshot can have been ingested.
    """

    batch: Batch
    rows: DataFrame
    fresh: DataFrame
    is_first: bool


@contextmanager
def next_delivery(
    name: str, rows: DataFrame, path: str, ledger: CommitLog
) -> Iterator[InputSnapshot]:
    """Yield a snapshot of ``rows``, a plain scan of ``path``, and mark its files ingested if the block succeeds.

    The file listing is logged first, so files that arrive after a failed run are never attributed to that run.
    """
    fs = Files(rows.sparkSession, path)
    base_uri = fs.address(path)
    scanned_files = {_strip_scheme(file) for file in rows.inputFiles()}
    listing = fs.data_files(path).items()
    current_files = {
        file: list(stats)
        for file, stats in listing
        if _strip_scheme(base_uri + file) in scanned_files
    }
    if len(current_files) < len(scanned_files):
        raise NotFoundError(f"some files of {path} went missing while it was listed")
    version = ledger.latest()
    state = ledger.read(version) or {"number": 0, "offered": None, "taken": {}}
    if current_files != state["offered"]:
        state |= {"number": state["number"] + 1, "offered": current_files}
        ledger.append(version, state)
        version += 1
    ingested_files = [
        base_uri + file
        for file, stats in current_files.items()
        if state["taken"].get(file) == stats
    ]
    new_df = (
        rows.withColumn(FILE, F.col("_metadata.file_path"))
        .where(~is_file_in(ingested_files))
        .drop(FILE)
    )
    yield InputSnapshot(
        Batch(name, state["number"]), rows, new_df, state["number"] == 1
    )
    if current_files != state["taken"]:
        ledger.append(version, state | {"taken": current_files})


def _strip_scheme(uri: str) -> str:
    """Strip a URI's scheme and leading slashes, since Hadoop writes either one slash or three."""
    return uri.partition(":")[2].lstrip("/")
