"""Jobs that run each operator on a directory of corpus tables and report compact per-document metrics and digests.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text), ``labels``
(doc_id, quality, toxic) and ``embeddings`` (vec_id, embedding). Tokenizer files are loaded from ``tokenizer_dir``,
which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seekframe.llm.batches import configure_arrow_batch_size, store, text_bytes
from seekframe.llm.chat import format_conversations, parse_conversations, text_part
from seekframe.llm.decontamination import find_contamination
from seekframe.llm.filter_audit import audit_filters, compute_filter_signals
from seekframe.llm.grid import compute_exact_sums, with_grid_point, with_deviation
from seekframe.llm.language_model import score_documents
from seekframe.llm.minhash import MinHash
from seekframe.llm.near_duplicates import group_near_duplicates
from seekframe.llm.quality import assess_quality
from seekframe.llm.quality_classifier import score_quality, train_quality
from seekframe.llm.repeats import remove_repeats
from seekframe.llm.sentence_pieces import decode_pieces, encode_pieces
from seekframe.llm.sharding import assign_shards, shard_for_key
from seekframe.llm.token_counts import count_tokens
from seekframe.llm.toxicity import score_toxicity, train_toxicity
from seekframe.llm.whitening import fit_whitening, identity_error, whiten
from seekframe.operators.skew import salted_join

SHARDS = 16
CONTEXT_TOKENS = 2048
COUNTING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
NEAR_COPIES = MinHash(threshold_percent=85)
TOXIC_FROM = 0.7
GOOD_FROM = 0.3
WHITENED_COMPONENTS = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table and configure the session for long texts; see ``configure_arrow_batch_size``."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(directory, name)


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def language_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under a trigram model, holding out a seventh of them from training."""
    held_out = in_fold(2, 7)
    scored_df = score_documents(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        train_on=~held_out,
    )
    metric_columns = [
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    ]
    return scored_df.select("doc_id", held_out.alias("held_out"), *metric_columns)


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's SentencePiece ids and whether they decode to the original text."""
    model_path = get_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    # Keep a digest instead of the text so that rows buffered for the Python worker stay small.
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_sha256", F.sha2(text_bytes(), 256)
    )
    decoded_df = decode_pieces(encode_pieces(docs, model_path), model_path)
    round_trip = F.sha2("decoded", 256) == F.col("text_sha256")
    return decoded_df.select(
        "doc_id", "n_tokens", "ids", round_trip.alias("round_trip")
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and whether deduplication keeps it."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"), NEAR_COPIES)


def _format_turn(turn: Column) -> Column:
    return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format and reparse (conv_id, turn, role, text) rows, then hash the turns and the loss-masked text."""
    messages_df = turns.withColumn("parts", F.array(text_part(F.col("text"))))
    # Disable segmentation because each SHA-256 digest covers a whole conversation.
    return parse_conversations(
        format_conversations(messages_df, turns_per_segment=None)
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", _format_turn), ""), 256).alias(
            "turns_sha256"
        ),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier one, with a digest of the remaining text."""
    return remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word counts, compression ratio and quality filter result."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_df = assess_quality(read_table(spark, data_dir, "documents"))
    return quality_df.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "compression_ratio",
        "rejected_for",
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and offending sentences, holding out a third of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    scored_df = score_toxicity(
        docs,
        train_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out)),
    )
    predicted = (F.col("score") >= TOXIC_FROM).cast("int")
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "offending",
    )


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot, and its shard if the shard count were increased by one."""
    sizes_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_bytes()).cast("long") + 1).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded_df = assign_shards(sizes_df, SHARDS, ties=["text_crc32", "size"])
    return sharded_df.select(
        *sizes_df.columns,
        "shard",
        "slot",
        shard_for_key("doc_id", SHARDS + 1).alias("grown_shard"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark and which items it matches."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_count_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's length in bytes and tokens, and whether it exceeds the context window."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted probability of being high quality, holding out a fifth of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    scored_df = score_quality(
        docs,
        train_quality(docs, read_table(spark, data_dir, "labels").where(~held_out)),
    )
    predicted = (F.col("score") >= GOOD_FROM).cast("int")
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "weak_points",
    )


def filter_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, high-quality and toxic documents removed by five common filters, per language and ordering."""
    signals_df = compute_filter_signals(
        read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    )
    label_aggs = (
        F.bool_or(F.col(label) == 1).alias(label) for label in ("quality", "toxic")
    )
    labels_df = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(*label_aggs)
    fail_conditions = {
        "A": F.expr("n_words < 200"),
        "B": F.expr("100 * n_distinct_words < 50 * n_words"),
        "C": F.expr("100 * n_capitals > 3 * n_code_points"),
        "D": F.expr("n_symbols > 0"),
        "E": F.col("is_copy"),
    }
    labelled_df = salted_join(
        store(signals_df), labels_df, ["doc_id"], signals_df.columns, "left"
    )
    return audit_filters(
        labelled_df,
        fail_conditions,
        F.col("lang"),
        {"good_lost": F.col("quality"), "toxic_lost": F.col("toxic")},
    )


def whitening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each valid embedding's whitened coordinate on each leading component, with fit diagnostics."""
    points_df = store(
        with_grid_point(read_table(spark, data_dir, "embeddings")).select(
            "vec_id", "point"
        )
    )
    model = fit_whitening(points_df, "point", WHITENED_COMPONENTS)
    valid_df = points_df.where(model.accepts("point"))
    whitened_df = whiten(valid_df, model, "point")
    deviation_df = with_deviation(
        whitened_df, model.count, compute_exact_sums(valid_df, len(model.mean))
    )
    return deviation_df.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.lit(model.explained.tolist())
        .cast("array<double>")[F.col("place")]
        .alias("explained"),
        F.lit(identity_error(whitened_df, model)).alias("identity_error"),
    )
