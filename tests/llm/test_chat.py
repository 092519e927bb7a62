"""Tests for chat formatting. All conversations and attachment URIs are synthetic."""

import random

from pyspark.sql import functions as F

from seekframe.llm.chat import (
    audio_part,
    document_part,
    format_conversations,
    image_part,
    parse_conversations,
    text_part,
)
from tests.llm.corpora import ODD_TEXTS


def text_messages(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumn("parts", F.array(text_part(F.col("text"))))


def message(spark, turn, role, *parts):
    columns = {
        "conv_id": F.lit(1),
        "turn": F.lit(turn),
        "role": F.lit(role),
        "parts": F.array(*parts),
    }
    return spark.range(1).withColumns(columns)


def test_formats_attachments_as_ordered_placeholders_with_token_counts(spark):
    user_parts = [
        text_part(F.lit("Voilà <image/>")),
        image_part(F.lit("a.png"), F.lit(56), F.lit(57)),
        audio_part(F.lit("b.wav"), F.lit(1.5)),
    ]
    assistant_parts = [
        text_part(F.lit("Sí")),
        document_part(F.lit("c.pdf"), F.lit(2)),
        text_part(F.lit("done")),
    ]
    messages = message(spark, 1, "assistant", *assistant_parts).union(
        message(spark, 0, "user", *user_parts)
    )
    [row] = parse_conversations(format_conversations(messages)).collect()
    assert row.formatted == (
        "<turn user>Voilà <\\image/>\n<image/>\n<audio/></turn>\n<turn assistant>Sí\n<document/>\ndone</turn>\n"
    )
    assert row.attachments == [
        ("image", "a.png", 6, 28),
        ("audio", "b.wav", 38, 37),
        ("document", "c.pdf", 2048, 73),
    ]
    assert (row.attachment_tokens, row.loss_spans, row.loss_text) == (
        2092,
        [(69, 3), (85, 4)],
        "Sídone",
    )


def test_handles_missing_sizes_unknown_types_and_null_parts(spark):
    null_col = F.lit(None)
    parts = [
        image_part(null_col, null_col, F.lit(-3)),
        audio_part(null_col, F.lit(float("nan"))),
        document_part(null_col, null_col),
        text_part(F.lit("clip")).withField("type", F.lit("video")),
        null_col,
    ]
    with_parts_df = message(spark, 0, "user", *parts)
    null_parts_df = with_parts_df.withColumns(
        {"turn": F.lit(1), "parts": F.when(F.lit(False), F.col("parts"))}
    )
    [row] = format_conversations(with_parts_df.union(null_parts_df)).collect()
    assert (
        row.formatted
        == "<turn user><image/>\n<audio/>\n<document/>\nclip\n</turn>\n<turn user></turn>\n"
    )
    assert [attachment.tokens for attachment in row.attachments] == [1, 1, 1024]


def test_round_trip_preserves_arbitrary_text_and_roles(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "\\",
        "/",
        ">",
        "turn",
        "</turn>\n",
        "<turn user>",
        "<image/>",
        "<\\/turn>",
        "\n",
        "$1",
        "é",
        "%2",
    ]
    texts = (
        ODD_TEXTS
        + ["".join(rng.choices(fragments, k=6)) for _ in range(400)]
        + ["<" + "\\" * 200_000 + "turn"]
    )
    roles = ["user", "assistant", "assistant", None, "", "tool >\n</turn>\n+%"]
    rows = [(i % 7, i, rng.choice(roles), text) for i, text in enumerate(texts)]
    result = parse_conversations(
        format_conversations(text_messages(spark, rng.sample(rows, len(rows))))
    ).collect()
    assert len(result) == 7
    for row in result:
        turns = [
            (role or "", text or "")
            for conv_id, _, role, text in rows
            if conv_id == row.conv_id
        ]
        assert (row.turns, row.n_turns) == (turns, len(turns))
        assert row.loss_text == "".join(
            text for role, text in turns if role == "assistant"
        )


def test_turn_order_is_deterministic_with_ties_duplicates_and_null_keys(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        (None, 0, "user", "a"),
    ]
    conflicting_df = text_messages(spark, rows).withColumns(
        {name: F.lit(1) for name in ["segment", "formatted", "start"]}
    )
    [row] = parse_conversations(
        format_conversations(conflicting_df, turns_per_segment=None)
    ).collect()
    assert [turn.text for turn in row.turns] == ["a", "a", "b", "last"]


def test_concatenated_segments_match_unsegmented_conversation(spark):
    messages = text_messages(
        spark,
        [
            (1, turn, ["user", "assistant"][turn % 2], f"n°{turn}")
            for turn in range(250)
        ],
    )
    segments = (
        parse_conversations(format_conversations(messages, turns_per_segment=100))
        .orderBy("segment")
        .collect()
    )
    [unsegmented] = parse_conversations(
        format_conversations(messages, turns_per_segment=None)
    ).collect()
    assert [segment.n_turns for segment in segments] == [100, 100, 50]
    assert "".join(segment.formatted for segment in segments) == unsegmented.formatted
    assert "".join(segment.loss_text for segment in segments) == unsegmented.loss_text


def test_empty_input_returns_no_conversations(spark):
    assert (
        parse_conversations(format_conversations(text_messages(spark, []))).collect()
        == []
    )
