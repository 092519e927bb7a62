"""Build posting lists from text columns.

Posting lists are stored in *blocks*: one row per term and bounded batch of documents, with parallel
arrays for the documents that contain the term. Each batch is inverted in the task that reads it, so
tokens are never shuffled, and even a term that occurs in every document yields only one row per batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from seekframe.columns import ROW_ID, quoted
from seekframe.functions.arrays import mark_run_starts, slice_bounds
from seekframe.functions.text import inverse_document_frequency, term_weight, tokenize
from seekframe.operators.lookup import LookupValues
from seekframe.session import materialize, repartition_if_small

# Sentinel term that no tokenizer emits. Every non-empty document is also indexed under it, with
# ``tf`` equal to its token count, so its posting list serves as the document length table.
LENGTH_TERM = ""

# ``field`` is the index of the text column among those inverted together. ``df`` and ``total_tf``
# are block-level aggregates, so statistics need not read the arrays. ``max_tf`` and ``min_spacing``
# (the minimum tokens per occurrence) bound the block's weights for any mean document length.
BLOCK_SCHEMA = f"""term string, field int, df int, total_tf bigint, max_tf int, min_spacing int,
    {ROW_ID} array<bigint>, tf array<int>, doc_length array<int>, positions array<array<int>>"""
_POSTING_COLUMNS = [ROW_ID, "tf", "doc_length"]
SCORE_UPPER_BOUND = "_ceiling"
# Inversion uses about 100 bytes per token, so batches are split on document boundaries at about this many tokens.
TOKENS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class FieldStatistics:
    """Per-field counts of non-empty documents and their tokens."""

    documents: list[int]
    tokens: list[int]

    @staticmethod
    def aggregates(num_fields: int) -> list[Column]:
        """Return the aggregate expressions over blocks whose results ``from_aggregates`` reads."""
        return [
            F.expr(
                f"coalesce(sum(if(term = '{LENGTH_TERM}' AND field = {field}, {name}, 0)), 0) AS {name}_{field}"
            )
            for field in range(num_fields)
            for name in ("df", "total_tf")
        ]

    @classmethod
    def from_aggregates(
        cls, values: Mapping[str, int], num_fields: int
    ) -> FieldStatistics:
        """Build the statistics from the results of ``aggregates``."""
        return cls(
            *(
                [values[f"{name}_{field}"] for field in range(num_fields)]
                for name in ("df", "total_tf")
            )
        )

    def __add__(self, other: FieldStatistics) -> FieldStatistics:
        return FieldStatistics(
            np.add(self.documents, other.documents).tolist(),
            np.add(self.tokens, other.tokens).tolist(),
        )

    @property
    def mean_lengths(self) -> list[float]:
        """The mean number of tokens per document in each field."""
        return [
            tokens / documents if documents else 0.0
            for documents, tokens in zip(self.documents, self.tokens)
        ]


@dataclass(frozen=True)
class WeightedPostings:
    """Blocks for a set of terms, with the two BM25 factors: each posting's ``weight`` and each term's ``idf``.

    The idf is joined to the queries rather than the postings. Postings are therefore shuffled only by
    document, never by term, so frequent terms do not cause partition skew.
    """

    blocks: DataFrame
    totals: FieldStatistics

    @property
    def bounded(self) -> DataFrame:
        """The blocks, each with an upper bound on its weights in ``_ceiling``."""
        return self.blocks.withColumn(
            SCORE_UPPER_BOUND, self._weight("max_tf", "max_tf * min_spacing")
        )

    def postings(
        self, with_positions: bool = False, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return the output of ``unpack`` with an added ``weight`` column."""
        return unpack(self.blocks, with_positions, keep).withColumn(
            "weight", self._weight("tf", "doc_length")
        )

    def terms(self) -> DataFrame:
        """Return ``field``, ``term``, ``df``, ``idf`` and the maximum ``_ceiling``, without reading any postings."""
        doc_count_sql = (
            f"array({', '.join(f'{count}L' for count in self.totals.documents)})[field]"
        )
        terms_df = self.bounded.groupBy("field", "term").agg(
            F.sum("df").alias("df"), F.max(SCORE_UPPER_BOUND).alias(SCORE_UPPER_BOUND)
        )
        return terms_df.withColumn(
            "idf", inverse_document_frequency("df", doc_count_sql)
        )

    def _weight(self, tf: str, doc_length: str) -> Column:
        return term_weight(
            tf,
            doc_length,
            f"array({', '.join(f'{mean!r}D' for mean in self.totals.mean_lengths)})[field]",
        )


class TextSource(Protocol):
    """Searchable text: either a stored index or columns tokenised at query time."""

    @property
    def tokenizer(self) -> str:
        """The tokenizer used for the text, which queries must also use."""

    def blocks_for(
        self, terms: DataFrame, with_positions: bool = False
    ) -> tuple[DataFrame, FieldStatistics]:
        """Return the blocks for a column of ``terms``, which are cheap to re-read, and statistics over all documents."""

    def for_many_passes(self, blocks: DataFrame) -> DataFrame:
        """Materialize ``blocks`` from ``blocks_for`` so repeated scans read no other terms. Positions may be dropped."""


@dataclass(frozen=True)
class ScannedText:
    """Unindexed text. Each search tokenises it once and keeps only the query terms."""

    rows: DataFrame
    columns: Sequence[str]
    tokenizer: str = "simple"

    def blocks_for(
        self, terms: DataFrame, with_positions: bool = False
    ) -> tuple[DataFrame, FieldStatistics]:
        """See ``TextSource``."""
        observation = Observation()
        lookup_terms = LookupValues(terms.union(doc_length_term(terms.sparkSession)))
        blocks = build_posting_blocks(
            self.rows,
            self.columns,
            self.tokenizer,
            with_positions,
            lookup_terms.as_texts(),
        )
        matched_df = materialize(
            lookup_terms.keep(blocks, "term").observe(
                observation, *FieldStatistics.aggregates(len(self.columns))
            )
        )
        return matched_df.where(
            f"term <> '{LENGTH_TERM}'"
        ), FieldStatistics.from_aggregates(observation.get, len(self.columns))

    def for_many_passes(self, blocks: DataFrame) -> DataFrame:
        """See ``TextSource``. These blocks are already filtered and materialized."""
        return blocks


def doc_length_term(spark: SparkSession) -> DataFrame:
    """Return a single-row DataFrame with the sentinel term for looking up document lengths."""
    return spark.sql(f"SELECT '{LENGTH_TERM}' AS term")


def build_posting_blocks(
    rows: DataFrame,
    columns: Sequence[str],
    tokenizer: str,
    with_positions: bool = True,
    term_filter: list[str] | None = None,
) -> DataFrame:
    """Build blocks for the text ``columns``. If ``term_filter`` is given, other tokens are dropped before sorting."""
    text_df = repartition_if_small(rows.select(ROW_ID, *map(quoted, columns)), ROW_ID)
    tokens_df = text_df.select(
        ROW_ID, *(tokenize(column, tokenizer).alias(column) for column in columns)
    )
    return _build_blocks_from_tokens(tokens_df, with_positions, term_filter)


def unpack(
    blocks: DataFrame, with_positions: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode blocks to one row per posting: ``term``, ``field``, ``row_id``, ``tf``, ``doc_length``, ``positions``."""
    array_columns = (
        [*_POSTING_COLUMNS, "positions"] if with_positions else _POSTING_COLUMNS
    )
    # The length term has null positions, and zipping with a null array would drop its documents.
    blocks = blocks.withColumn("positions", F.expr("coalesce(positions, array())"))
    return blocks.selectExpr(
        "term", "field", *keep, f"inline(arrays_zip({', '.join(array_columns)}))"
    )


def pack(postings: DataFrame) -> DataFrame:
    """Group unpacked postings back into blocks within each partition, without a shuffle."""

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = batch.set_column(0, "term", batch["term"].dictionary_encode())
            yield _postings_to_blocks(
                encoded.take(np.lexsort((encoded["term"].indices, encoded["field"])))
            )

    return postings.selectExpr("term", "field", "* EXCEPT (term, field)").mapInArrow(
        pack_batches, BLOCK_SCHEMA
    )


def term_statistics(blocks: DataFrame) -> DataFrame:
    """Return the document frequency (``df``) and total term frequency (``total_tf``) per field and term."""
    grouped = blocks.where(f"term <> '{LENGTH_TERM}'").groupBy("field", "term")
    return grouped.agg(F.expr("sum(df) AS df"), F.expr("sum(total_tf) AS total_tf"))


def compute_vocabularies(
    rows: DataFrame, column: str, tokenizers: Sequence[str]
) -> DataFrame:
    """Compute ``df`` and ``total_tf`` per ``tokenizer`` and term for a column, in a single scan."""
    text_df = repartition_if_small(rows.select(ROW_ID, quoted(column)), ROW_ID)
    blocks = _build_blocks_from_tokens(
        text_df.select(
            ROW_ID, *(tokenize(column, name).alias(name) for name in tokenizers)
        ),
        False,
    )
    tokenizer = F.lit(list(tokenizers))[F.col("field")]
    return term_statistics(blocks).select(
        tokenizer.alias("tokenizer"), "term", "df", "total_tf"
    )


def _build_blocks_from_tokens(
    tokens_df: DataFrame, with_positions: bool, term_filter: list[str] | None = None
) -> DataFrame:
    """Build blocks from rows containing a row id and one token array per field."""

    def invert_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for field, token_lists in enumerate(batch.columns[1:]):
                for start, end in slice_bounds(
                    pc.list_value_length(token_lists).to_numpy(), TOKENS_PER_BATCH
                ):
                    postings = _postings(
                        batch[ROW_ID][start:end],
                        token_lists[start:end],
                        field,
                        with_positions,
                        term_filter,
                    )
                    yield from map(_postings_to_blocks, postings)

    return tokens_df.mapInArrow(invert_batches, BLOCK_SCHEMA)


def _postings(
    row_ids: pa.Array,
    tokens: pa.Array,
    field: int,
    with_positions: bool,
    term_filter: list[str] | None,
) -> Iterator[pa.RecordBatch]:
    """Yield one field's postings grouped by term, followed by the postings of the length term."""
    doc_lengths = pc.list_value_length(tokens).to_numpy()

    def build_batch(
        terms: pa.Array, doc_indices: np.ndarray, tf: np.ndarray
    ) -> pa.RecordBatch:
        doc_columns = {
            ROW_ID: row_ids.take(doc_indices).cast(pa.int64()),
            "tf": tf,
            "doc_length": doc_lengths[doc_indices],
        }
        return pa.record_batch(
            {
                "term": terms,
                "field": np.full(len(terms), field, np.int32),
                **doc_columns,
            }
        )

    flat_tokens = tokens.flatten()
    token_to_doc = pc.list_parent_indices(tokens).to_numpy()
    token_indices = (
        np.arange(len(flat_tokens))
        if term_filter is None
        else np.flatnonzero(
            pc.is_in(flat_tokens, pa.array(term_filter, flat_tokens.type))
        )
    )
    encoded = (
        flat_tokens if term_filter is None else flat_tokens.take(token_indices)
    ).dictionary_encode()
    token_to_doc = token_to_doc[token_indices]
    term_order = pc.sort_indices(encoded.indices).to_numpy()
    bounds = _run_bounds(
        encoded.indices.to_numpy()[term_order], token_to_doc[term_order]
    )
    first_indices = term_order[bounds[:-1]]
    postings = build_batch(
        encoded.take(first_indices), token_to_doc[first_indices], np.diff(bounds)
    )
    if with_positions:
        positions = (
            token_indices - (np.cumsum(doc_lengths) - doc_lengths)[token_to_doc]
        )[term_order].astype(np.int32)
        postings = postings.append_column(
            "positions", pa.ListArray.from_arrays(bounds, positions)
        )
    yield postings

    non_empty_docs = np.flatnonzero(doc_lengths)
    length_terms = pa.repeat(
        pa.scalar(LENGTH_TERM, encoded.dictionary.type), len(non_empty_docs)
    ).dictionary_encode()
    yield build_batch(length_terms, non_empty_docs, doc_lengths[non_empty_docs])


def _postings_to_blocks(postings: pa.RecordBatch) -> pa.RecordBatch:
    """Build one block per run of consecutive postings with the same field and dictionary-encoded term."""
    bounds = _run_bounds(
        postings["term"].indices.to_numpy(), postings["field"].to_numpy()
    )
    starts = bounds[:-1]
    tf = postings["tf"].to_numpy()
    block_columns = {
        "term": postings["term"].take(starts).dictionary_decode(),
        "field": postings["field"].take(starts),
        "df": np.diff(bounds),
        "total_tf": np.add.reduceat(tf, starts, dtype=np.int64),
        "max_tf": np.maximum.reduceat(tf, starts),
        "min_spacing": np.minimum.reduceat(
            postings["doc_length"].to_numpy() // tf, starts
        ),
        **{
            name: pa.ListArray.from_arrays(bounds, postings[name])
            for name in postings.schema.names[2:]
        },
    }
    block_columns.setdefault(
        "positions", pa.nulls(len(starts), pa.list_(pa.list_(pa.int32())))
    )
    return pa.record_batch(block_columns)


def _run_bounds(*columns: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(mark_run_starts(*columns)), len(columns[0])).astype(
        np.int32
    )
