"""Inverted index for full-text search."""

from __future__ import annotations

import operator
from dataclasses import asdict
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from seekframe.columns import ROW_ID
from seekframe.indexes.base import Index
from seekframe.operators.lookup import LookupValues
from seekframe.operators.postings import (
    FieldStatistics,
    build_posting_blocks,
    doc_length_term,
    pack,
    unpack,
)
from seekframe.session import run_concurrently, materialize
from seekframe.sources.snapshot import IndexRecord


class TextIndex(Index):
    """Postings, document lengths and field statistics for one or more text columns. Implements ``TextSource``."""

    kind = "Fts"
    key = "term"

    @property
    def tokenizer(self) -> str:
        """The tokenizer that the index was built with."""
        return self.record.options["tokenizer"]

    @property
    def has_positions(self) -> bool:
        """Whether the postings store token positions, which phrase search requires."""
        return self.record.options["with_positions"]

    def derive(self, rows: DataFrame) -> DataFrame:
        """Return the posting blocks for ``rows``; see ``seekframe.operators.postings``."""
        return build_posting_blocks(
            rows, self.record.columns, self.tokenizer, self.has_positions
        )

    def totals(self) -> FieldStatistics:
        """Return document counts, token counts and mean lengths for the current state of the table."""
        if self.is_current:
            return reduce(
                operator.add,
                (
                    FieldStatistics(p["documents"], p["tokens"])
                    for p in self.record.parts.values()
                ),
            )
        return self._totals_of(
            self.entries(LookupValues(doc_length_term(self.store.spark)))
        )

    def blocks_for(
        self, terms: DataFrame, with_positions: bool = False
    ) -> tuple[DataFrame, FieldStatistics]:
        """Return the posting blocks for ``terms`` and the field statistics, as a freshly built index would."""
        if with_positions and not self.has_positions:
            raise ValueError(
                f"phrase search needs positions, and {self.record.name} was built without them"
            )
        blocks = self.entries(LookupValues(terms))
        if self.is_current:
            return blocks, self.totals()
        return tuple(
            run_concurrently(self.store.spark, lambda: materialize(blocks), self.totals)
        )

    def for_many_passes(self, blocks: DataFrame) -> DataFrame:
        """See ``TextSource``. Parquet pushdown prunes little for long term lists, so each pass would scan whole buckets."""
        if not self.is_current:
            # Already materialized by ``blocks_for``.
            return blocks
        return materialize(
            blocks.withColumn(
                "positions", F.lit(None).cast(blocks.schema["positions"].dataType)
            )
        )

    def _totals_of(self, doc_lengths: DataFrame) -> FieldStatistics:
        num_fields = len(self.record.columns)
        return FieldStatistics.from_aggregates(
            doc_lengths.agg(*FieldStatistics.aggregates(num_fields)).first().asDict(),
            num_fields,
        )

    def _recounted(self, stats: dict[str, Any]) -> dict[str, Any]:
        return _totals_to_stats(
            self._totals_of(
                self.stored(LookupValues(doc_length_term(self.store.spark)))
            )
        )

    def _holding(self, entries: DataFrame, row_ids: DataFrame) -> DataFrame:
        return super()._holding(entries.withColumn(ROW_ID, F.explode(ROW_ID)), row_ids)

    def _without(self, entries: DataFrame, row_ids: DataFrame) -> DataFrame:
        return pack(
            unpack(entries, self.has_positions).join(row_ids, ROW_ID, "left_anti")
        )

    def _save(
        self, bucketed: DataFrame, folder: str, record: IndexRecord
    ) -> dict[str, Any]:
        num_fields = len(self.record.columns)
        observation = Observation()
        super()._save(
            bucketed.observe(observation, *FieldStatistics.aggregates(num_fields)),
            folder,
            record,
        )
        return _totals_to_stats(
            FieldStatistics.from_aggregates(observation.get, num_fields)
        )


def _totals_to_stats(totals: FieldStatistics) -> dict[str, Any]:
    return asdict(totals) | {"mean_lengths": totals.mean_lengths}
