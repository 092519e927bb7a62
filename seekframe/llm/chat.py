"""Format conversations of typed content parts as training text, using only built-in DataFrame functions.

A message is rendered as ``<turn ROLE>``, its newline-separated parts, and ``</turn>`` followed by a newline.
Text parts are escaped. Images, audio and documents become placeholders such as ``<image/>``, and are listed as
attachments with the number of tokens that each placeholder expands to. All offsets are zero-based UTF-8 byte offsets.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
TURN_OPENS = "<turn "
ROLE_ENDS = ">"
TURN_ENDS = "</turn>\n"
# Matches the text after "<" that identifies a control token, including any leading backslashes.
_CONTROL_TOKEN_PATTERN = r"(\\*+/?(?:turn|image|audio|document))"


def _make_part(part_type: str, **fields: Column) -> Column:
    fields["type"] = F.lit(part_type)
    return F.struct(
        *(
            fields.get(name, F.lit(None)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        )
    )


def text_part(text: Column) -> Column:
    """Build a plain-text content part."""
    return _make_part("text", text=text)


def image_part(uri: Column, width: Column, height: Column) -> Column:
    """Build a content part that references an image, with its dimensions in pixels."""
    return _make_part("image", uri=uri, width=width, height=height)


def audio_part(uri: Column, seconds: Column) -> Column:
    """Build a content part that references an audio recording."""
    return _make_part("audio", uri=uri, seconds=seconds)


def document_part(uri: Column, pages: Column) -> Column:
    """Build a content part that references a document, with its page count."""
    return _make_part("document", uri=uri, pages=pages)


def escape(text: Column) -> Column:
    r"""Escape control tokens by adding a backslash: ``</turn>`` becomes ``<\/turn>``. Other text is unchanged."""
    return F.regexp_replace(text, f"<{_CONTROL_TOKEN_PATTERN}", r"<\\$1")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, rf"<\\{_CONTROL_TOKEN_PATTERN}", "<$1")


class PartVisitor(ABC):
    """Maps a content part to a value by dispatching on its type. Unknown types are treated as text."""

    def visit(self, part: Column) -> Column:
        """Dispatch ``part`` to the method for its type."""
        return (
            F.when(part["type"] == "image", self.image(part))
            .when(part["type"] == "audio", self.audio(part))
            .when(part["type"] == "document", self.document(part))
            .otherwise(self.text(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column:
        """Return the value for a text part."""

    @abstractmethod
    def image(self, part: Column) -> Column:
        """Return the value for an image part."""

    @abstractmethod
    def audio(self, part: Column) -> Column:
        """Return the value for an audio part."""

    @abstractmethod
    def document(self, part: Column) -> Column:
        """Return the value for a document part."""


@dataclass(frozen=True)
class PartFlattener(PartVisitor):
    """Maps each part to its rendered ``content``, plus the ``type``, ``uri`` and ``tokens`` of attachments.

    A missing, non-positive or non-finite size counts as one patch, audio token or page.
    """

    patch_pixels: int = 28
    audio_tokens_per_second: float = 25.0
    tokens_per_page: int = 1024

    def text(self, part: Column) -> Column:
        return self._flat(
            escape(F.coalesce(part["text"], F.lit(""))), "text", F.lit(None), F.lit(0)
        )

    def image(self, part: Column) -> Column:
        patches = self._units(part["width"] / self.patch_pixels) * self._units(
            part["height"] / self.patch_pixels
        )
        return self._placeholder("image", part, patches)

    def audio(self, part: Column) -> Column:
        return self._placeholder(
            "audio", part, self._units(part["seconds"] * self.audio_tokens_per_second)
        )

    def document(self, part: Column) -> Column:
        return self._placeholder(
            "document", part, self._units(part["pages"]) * self.tokens_per_page
        )

    def _placeholder(self, part_type: str, part: Column, tokens: Column) -> Column:
        return self._flat(F.lit(f"<{part_type}/>"), part_type, part["uri"], tokens)

    @staticmethod
    def _units(amount: Column) -> Column:
        return F.when((amount > 1) & (amount < 2**31), F.ceil(amount)).otherwise(1)

    @staticmethod
    def _flat(content: Column, part_type: str, uri: Column, tokens: Column) -> Column:
        fields = [
            F.lit(part_type).alias("type"),
            uri.cast("string").alias("uri"),
            tokens.cast("long").alias("tokens"),
        ]
        return F.struct(content.alias("content"), *fields)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _format_messages(
    messages: DataFrame, visitor: PartFlattener, trained_role: str
) -> DataFrame:
    """Render each message as ``formatted`` text, with the byte span of each part in ``marks``."""
    flattened_df = messages.select(
        "conv_id",
        "turn",
        F.col("role").eqNullSafe(trained_role).alias("trained"),
        F.concat(
            F.lit(TURN_OPENS),
            F.url_encode(F.coalesce("role", F.lit(""))),
            F.lit(ROLE_ENDS),
        ).alias("header"),
        F.coalesce(F.transform("parts", visitor.visit), F.array()).alias("parts"),
    ).withColumn(
        "sizes", F.transform("parts", lambda part: F.octet_length(part["content"]))
    )

    def to_span(part: Column, index: Column) -> Column:
        start = (
            F.octet_length("header") + _array_sum(F.slice("sizes", 1, index)) + index
        )
        span = part.withField("start", start).withField("length", F.get("sizes", index))
        return span.withField("trained", F.col("trained")).dropFields("content")

    text = F.concat("header", F.array_join("parts.content", "\n"), F.lit(TURN_ENDS))
    return flattened_df.select(
        "conv_id",
        "turn",
        text.alias("formatted"),
        F.transform("parts", to_span).alias("marks"),
    )


def format_conversations(
    messages: DataFrame,
    visitor: PartFlattener = PartFlattener(),
    trained_role: str = "assistant",
    turns_per_segment: int | None = 1024,
) -> DataFrame:
    """Format messages ``(conv_id, turn, role, parts)`` into one row per conversation and ``segment``.

    Segment ``s`` starts at turn ``s * turns_per_segment``, so a very long conversation is spread across many rows and
    tasks. Concatenating its segments in order gives the full text. ``None`` keeps each conversation in one row.

    The result has ``n_turns``, ``formatted``, ``loss_spans`` (start and length of each text part from
    ``trained_role``), ``attachments`` (type, uri, tokens and start of each placeholder, in order) and their total
    ``attachment_tokens``. A null role, text or parts list is treated as empty, and null IDs form one conversation.
    Messages with a null turn number come last, in the null segment. Duplicate rows are kept, and ties on turn
    number are broken by formatted text. Other columns are ignored.
    """
    group_keys = ["conv_id", "segment"]
    segment = (
        F.floor(F.col("turn") / turns_per_segment)
        if turns_per_segment
        else F.lit(0).cast("long")
    )
    turn_window = Window.partitionBy(*group_keys).orderBy(
        F.asc_nulls_last("turn"), "formatted"
    )
    num_bytes = F.octet_length("formatted")
    offsets_df = (
        _format_messages(messages, visitor, trained_role)
        .withColumn("segment", segment)
        .withColumn(
            "start",
            F.sum(num_bytes).over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
            - num_bytes,
        )
        .withColumn(
            "marks",
            F.transform(
                "marks",
                lambda span: span.withField("start", span["start"] + F.col("start")),
            ),
        )
    )
    turns = F.sort_array(F.collect_list(F.struct("start", "formatted", "marks")))
    segments_df = offsets_df.groupBy(*group_keys).agg(turns.alias("turns"))

    spans = F.flatten("turns.marks")
    loss_spans = F.filter(
        spans, lambda span: span["trained"] & (span["type"] == "text")
    )
    attachments = F.filter(spans, lambda span: span["type"] != "text")
    return segments_df.select(
        *group_keys,
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join("turns.formatted", "").alias("formatted"),
        F.transform(
            loss_spans, lambda span: span.dropFields("type", "uri", "tokens", "trained")
        ).alias("loss_spans"),
        F.transform(
            attachments, lambda span: span.dropFields("length", "trained")
        ).alias("attachments"),
        _array_sum(attachments["tokens"]).alias("attachment_tokens"),
    )


def parse_conversations(conversations: DataFrame) -> DataFrame:
    """Parse formatted text, adding unescaped ``turns`` (role and text) and ``loss_text`` (text in the loss spans)."""

    def parse_turn(turn: Column) -> Column:
        role_end = F.instr(turn, ROLE_ENDS)
        role = F.url_decode(
            F.substr(turn, F.lit(len(TURN_OPENS) + 1), role_end - len(TURN_OPENS) - 1)
        )
        return F.struct(
            role.alias("role"), unescape(F.substr(turn, role_end + 1)).alias("text")
        )

    def extract_loss_text(data: Column) -> Column:
        spans = F.transform(
            "loss_spans",
            lambda span: data.substr((span["start"] + 1).cast("int"), span["length"]),
        )
        return F.array_join(
            F.transform(spans, lambda span: unescape(span.cast("string"))), ""
        )

    turns = F.transform(F.array_remove(F.split("formatted", TURN_ENDS), ""), parse_turn)
    # Wrap the bytes in a single-element array so the cast runs once per row instead of once per span.
    loss_text = F.transform(
        F.array(F.col("formatted").cast("binary")), extract_loss_text
    )[0]
    return conversations.withColumns({"turns": turns, "loss_text": loss_text})
