"""Load JSON row dictionaries into a table."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seekframe.columns import REASON
from seekframe.functions.row_dictionaries import parse_row_dictionaries
from seekframe.operators.changes import anti_join_stored
from seekframe.operators.skew import filter_by_keys
from seekframe.session import (
    cached,
    run_concurrently,
    materialize,
    repartition_if_small,
)
from seekframe.sources.schema import has_bad_vector
from seekframe.sources.snapshot import Batch
from seekframe.table import Table

PAYLOAD = "payload"
# True for a well-formed line with a vector of the wrong length. Stored if the table declares this column.
BAD_VECTOR = "bad_vector"


@dataclass(frozen=True)
class IngestReport:
    """Line counts by outcome. The three counts sum to the number of input lines."""

    written: int
    dropped: int
    rejected: int


def validate_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each ``payload``, adding the columns of ``schema`` plus ``reason`` and ``bad_vector``.

    Only malformed lines (those with a non-null reason) keep their payload.
    """
    parsed = parse_row_dictionaries(
        repartition_if_small(lines, *lines.columns), PAYLOAD, schema
    )
    validation_columns = {
        BAD_VECTOR: F.isnull(REASON) & has_bad_vector(schema),
        PAYLOAD: F.expr(f"if({REASON} IS NULL, NULL, {PAYLOAD})"),
    }
    return parsed.withColumns(validation_columns)


def ingest_lines(
    lines: DataFrame,
    schema: StructType,
    table: Table,
    quarantine: Table,
    on_bad_vectors: Literal["error", "drop", "fill"] = "error",
    fill_value: float = 0.0,
    batch: Batch | None = None,
) -> IngestReport:
    """Append well-formed lines to ``table`` and malformed lines to ``quarantine``.

    Each table receives the columns in its own schema, selected from the output of ``validate_lines``.
    """
    with cached(validate_lines(lines, schema)) as validated:
        bad_vector_count = validated.where(BAD_VECTOR).count()
        well_formed = validated.where(f"{REASON} IS NULL").select(*table.schema.names)
        malformed = validated.where(f"{REASON} IS NOT NULL").select(
            *quarantine.schema.names
        )
        written, rejected = run_concurrently(
            table.spark,
            lambda: table.add(
                well_formed,
                on_bad_vectors=on_bad_vectors,
                fill_value=fill_value,
                batch=batch,
            ),
            lambda: quarantine.add(malformed, batch=batch),
        )
    return IngestReport(
        written.inserted,
        bad_vector_count if on_bad_vectors == "drop" else 0,
        rejected.inserted,
    )


def ingest_valid_uploads(
    lines: DataFrame,
    schema: StructType,
    table: Table,
    upload_key: str,
    line_key: str,
    batch: Batch | None = None,
) -> DataFrame:
    """Append only the uploads whose lines are all valid, and return one report row per ``upload_key``.

    The report has ``line_count``, ``malformed_lines``, ``bad_vector_lines``, ``rows_written`` (counted
    in the table) and, for a rejected upload, its ``first_faulty_line`` and ``reason``.
    Lines whose ``line_key`` is already in the table are not appended again.
    """
    invalid_line = f"if({REASON} IS NOT NULL OR {BAD_VECTOR}, {line_key}, NULL)"
    aggregates = [
        "count(*) AS line_count",
        f"count({REASON}) AS malformed_lines",
        f"count_if({BAD_VECTOR}) AS bad_vector_lines",
        f"min({invalid_line}) AS first_faulty_line",
        f"min_by(coalesce({REASON}, 'vector of the wrong length'), {invalid_line}) AS {REASON}",
    ]
    with cached(validate_lines(lines, schema)) as validated:
        report = materialize(
            validated.groupBy(upload_key).agg(*map(F.expr, aggregates))
        )
        rejected_uploads = report.where("first_faulty_line IS NOT NULL").select(
            upload_key
        )
        accepted_lines = filter_by_keys(
            validated.where(f"{invalid_line} IS NULL"),
            rejected_uploads,
            "left_anti",
            [line_key],
        )
        table.add(
            anti_join_stored(
                accepted_lines.select(*table.schema.names), table.read(), [line_key]
            ),
            batch=batch,
        )
    written_counts = (
        table.read().groupBy(upload_key).agg(F.expr("count(*) AS rows_written"))
    )
    return report.join(written_counts, upload_key, "left").fillna({"rows_written": 0})
