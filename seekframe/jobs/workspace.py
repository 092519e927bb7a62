"""Input and output handling for a single job run."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable, Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from seekframe.columns import require_columns
from seekframe.database import Database
from seekframe.indexes.catalog import IndexSpec
from seekframe.jobs.datasets import PASSAGES_SCHEMA, SCHEMAS, TEXT, fields
from seekframe.operators.queries import QueryBatch
from seekframe.operators.ranking import first_per_key
from seekframe.operators.repeated import search_deduplicated
from seekframe.operators.skew import filter_by_keys
from seekframe.session import run_concurrently, materialize, create_scratch_folder
from seekframe.sources.commit_log import CommitLog
from seekframe.sources.deliveries import InputSnapshot, next_delivery
from seekframe.sources.files import allocate_path
from seekframe.sources.schema import split_rejects
from seekframe.sources.snapshot import Batch
from seekframe.streaming.feeds import Sink, process_available, file_stream
from seekframe.streaming.sinks import append_sink, with_validation, with_maintenance
from seekframe.table import Table

logger = logging.getLogger(__name__)


def run_once(step: str) -> Batch:
    """Return a batch marker that makes a write idempotent across reruns on the same database."""
    return Batch(step, 0)


class Workspace:
    """Reads input tables from ``data_dir`` and stores tables, results and reports in ``database_dir``."""

    def __init__(
        self, spark: SparkSession, data_dir: str, database_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._database_dir = database_dir

    @cached_property
    def database(self) -> Database:
        """The database that stores this run's tables."""
        return Database(
            self.spark,
            self._database_dir or create_scratch_folder(self.spark, "database"),
        )

    def path(self, name: str) -> str:
        """Return the file or directory path of an input table."""
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read an input table, dropping any partition columns that are not in its schema."""
        return (
            self.spark.read.schema(SCHEMAS[name])
            .parquet(self.path(name))
            .selectExpr(*SCHEMAS[name].names)
        )

    def stream(self, name: str, sink: Sink, table: Table) -> None:
        """Stream an input table's unprocessed files into ``table`` through ``sink``."""
        stream = file_stream(self.spark, self.path(name), SCHEMAS[name])
        process_available(
            stream,
            with_maintenance(sink, table),
            f"{self.database.folder}/checkpoints/{name}",
        )

    def requests(self, **options: Any) -> QueryBatch:
        """Return the saved searches, passing ``options`` to ``QueryBatch``."""
        return QueryBatch(self.read("search_requests"), ["request_id"], **options)

    def logged_queries(self, **options: Any) -> QueryBatch:
        """Return the query log deduplicated by ``query_id``, passing ``options`` to ``QueryBatch``."""
        return QueryBatch(
            first_per_key(self.read("query_log"), ["query_id"], ["query_id"]),
            ["query_id"],
            **options,
        )

    def answer_log(
        self,
        input_columns: Sequence[str],
        search: Callable[[QueryBatch], DataFrame],
        **options: Any,
    ) -> DataFrame:
        """Return the hits for every logged query, running ``search`` on queries deduplicated by ``input_columns``."""
        return search_deduplicated(
            QueryBatch(self.read("query_log"), ["query_id"], **options),
            input_columns,
            search,
        )

    def table(
        self, name: str, columns: Iterable[StructField], keys: Sequence[str] = ()
    ) -> Table:
        """Open a table in this run's database, creating an empty one if it does not exist."""
        return self.database.create_table(
            name, StructType(list(columns)), exist_ok=True, keys=keys
        )

    def stored_passages(self, *extra_fields: StructField) -> Table:
        """Register the passage files as a table in place, without copying them. ``extra_fields`` start as null.

        Files that have arrived since a previous run are appended and added to the table's indexes.
        """
        schema = StructType([*PASSAGES_SCHEMA, *extra_fields])
        table = self.database.create_table(
            "passages", schema, exist_ok=True, adopt=self.path("passages"), keys=["id"]
        )
        if table.store.snapshot().operation == "adopt":
            table.indexes.refresh()
        return table

    @cached_property
    def latest_load(self) -> int:
        """The maximum ``load_no`` in the passages."""
        return self.read("passages").selectExpr("coalesce(max(load_no), 0)").first()[0]

    def indexed_before_latest_load(
        self, columns: Sequence[str], *specs: IndexSpec
    ) -> Table:
        """Write ``columns`` of the earlier loads to a table, build its indexes, then append the latest load.

        New files can change which load is the latest, so the table is rebuilt whenever any arrive.
        """
        table = self.table("passages", [PASSAGES_SCHEMA[name] for name in columns])
        with self.delivery("passages") as snapshot:
            earlier, latest = (
                snapshot.rows.where(f"load_no {op} {self.latest_load}")
                for op in ("<", ">=")
            )
            table.add(
                earlier.select(*columns),
                "overwrite",
                "keep",
                batch=Batch("earlier", snapshot.batch.number),
            )
            table.indexes.ensure(*specs)
            table.add(
                latest.select(*columns),
                "append",
                "keep",
                batch=Batch("latest", snapshot.batch.number),
            )
        return table

    def quarantine(self, source: str) -> Table:
        """Return the quarantine table that stores rows rejected from ``source``, each with its ``reason``."""
        return self.table(
            f"rejected_{source}", [*SCHEMAS[source].toNullable(), *fields(reason=TEXT)]
        )

    def guarded(self, source: str, sink: Sink, required: Sequence[str] = ()) -> Sink:
        """Wrap ``sink`` to validate rows against the passages schema and quarantine the invalid ones."""
        return with_validation(
            sink,
            PASSAGES_SCHEMA,
            append_sink(self.quarantine(source), on_bad_vectors="keep"),
            required,
        )

    def delivery(self, source: str) -> AbstractContextManager[InputSnapshot]:
        """Open a snapshot of an input table and its new rows since the last run. Fails on undeclared columns."""
        path = self.path(source)
        stored_columns = (
            self.spark.read.option("recursiveFileLookup", True).parquet(path).columns
        )
        require_columns(stored_columns, SCHEMAS[source].names)
        commit_log = CommitLog(
            self.database.files, f"{self.database.folder}/_deliveries/{source}"
        )
        return next_delivery(source, self.read(source), path, commit_log)

    def deliver(
        self,
        source: str,
        sink: Sink,
        required: Sequence[str] = (),
        per: str | None = "id",
    ) -> None:
        """Validate an input table against the passages schema, send valid rows to ``sink`` and quarantine the rest.

        A rerun reprocesses all rows, old and new, whose key in column ``per`` appears in a new file, so the sink
        can treat them as a single batch. With ``per=None``, it reprocesses the entire input.
        """
        with self.delivery(source) as snapshot:
            accepted, rejected = split_rejects(snapshot.rows, PASSAGES_SCHEMA, required)
            if per and not snapshot.is_first:
                accepted = filter_by_keys(
                    accepted,
                    snapshot.fresh.select(per),
                    "left_semi",
                    [accepted.columns[0]],
                )
            write_rejects = partial(
                self.set_aside, self.quarantine(source), rejected, snapshot
            )
            run_concurrently(
                self.spark, partial(sink, accepted, snapshot.batch), write_rejects
            )

    def set_aside(
        self, quarantine: Table, rejected: DataFrame, snapshot: InputSnapshot
    ) -> None:
        """Given all ``rejected`` rows of an input, append those that are not yet in ``quarantine``."""
        existing_rejects = quarantine.read().select(*rejected.columns)
        new_rejects = (
            rejected if snapshot.is_first else rejected.exceptAll(existing_rejects)
        )
        quarantine.add(new_rejects, on_bad_vectors="keep", batch=snapshot.batch)

    def output_path(self, parent: str, name: str) -> str:
        """Return an unused path in the database's ``parent`` directory, so runs never overwrite each other's output."""
        return allocate_path(f"{self.database.folder}/{parent}", f"{name}-")

    def save(self, name: str, result: DataFrame) -> DataFrame:
        """Write a result to a new directory under ``results`` and read it back."""
        output_dir = self.output_path("results", name)
        logger.info("writing %s to %s", name, output_dir)
        return materialize(result, output_dir)

    def report(self, name: str, metrics: Any) -> None:
        """Log ``metrics``, which may contain dataclasses, and write them as JSON under ``reports``."""
        payload = json.dumps(metrics, default=asdict)
        logger.info("%s: %s", name, payload)
        self.database.files.publish(
            self.output_path("reports", name) + ".json", payload.encode()
        )
