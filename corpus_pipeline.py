"""Pipeline from a raw corpus to token ids: quality filtering, two deduplication passes, decontamination, tokenization.

Each stage takes the session, the output of the previous stage, and the directory of the corpus tables. Every stage
except the last preserves its input columns, whatever they are, and an empty input produces an empty output.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seekframe.llm.batches import configure_arrow_batch_size, materialize_result
from seekframe.llm.decontamination import find_contamination
from seekframe.llm.near_duplicates import drop_near_duplicates
from seekframe.llm.quality import assess_quality
from seekframe.llm.queries import PIECE_MODEL, read_table, get_tokenizer_path
from seekframe.llm.repeats import remove_repeats
from seekframe.llm.sentence_pieces import encode_pieces

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _pack_original_columns(docs: DataFrame) -> DataFrame:
    """Select the id and text, packing the non-text columns into a struct so operator output cannot overwrite them."""
    configure_arrow_batch_size(docs.sparkSession)
    return docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("original")
    )


def _restore_original_columns(packed: DataFrame, docs: DataFrame) -> DataFrame:
    """Reverse ``_pack_original_columns``, keeping the current value of ``text``."""
    return packed.select(
        [
            name if name == "text" else F.col("original")[name].alias(name)
            for name in docs.columns
        ]
    )


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible, including all null and empty ones.

    Texts are evaluated without truncation. Duplicate rows are either all kept or all dropped.
    """
    return _restore_original_columns(
        assess_quality(_pack_original_columns(docs)).where("kept"), docs
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose five-word shingles are at least 80% similar, keeping one row with the lowest id.

    Texts are compared without truncation. Null and empty texts match no other document and are kept. Duplicate rows
    are reduced to one.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that appear in an earlier document, and update ``n_chars``.

    Documents left blank by the removal are dropped. Documents without repeated passages are unchanged, even if null
    or empty. Rows with the same id are not deduplicated against each other.
    """
    df = remove_repeats(_pack_original_columns(docs), whole_characters=True)
    changed = F.col("n_removed") > 0
    new_text = F.col("kept_bytes").cast("string")
    df = df.where(~changed | new_text.rlike(r"\S")).withColumn(
        "text", F.when(changed, new_text).otherwise(F.col("text"))
    )
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        updated = F.col("original").withField("n_chars", length)
        df = df.withColumn(
            "original", F.when(changed, updated).otherwise(F.col("original"))
        )
    return _restore_original_columns(df, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item.

    Texts are searched without truncation. Null and empty texts never match and are kept. Duplicate rows are either
    all kept or all dropped.
    """
    flagged = find_contamination(
        _pack_original_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_original_columns(flagged.where("NOT contaminated"), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's SentencePiece ``ids`` and ``n_tokens``, replacing any existing columns with those names.

    Long texts are not truncated, null and empty texts produce no ids, and duplicate rows are each encoded.
    """
    configure_arrow_batch_size(spark)
    return encode_pieces(docs, get_tokenizer_path(PIECE_MODEL))


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", keep_quality),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
