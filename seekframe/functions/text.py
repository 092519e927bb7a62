"""Tokenizers and BM25 weights (Robertson and Zaragoza, 2009) as column expressions."""

from __future__ import annotations

from typing import Literal, get_args

from pyspark.sql import Column
from pyspark.sql import functions as F

from seekframe.columns import quoted

Tokenizer = Literal["simple", "whitespace", "raw"]

# Patterns that match a single token.
ALPHANUMERIC_PATTERN = r"[\p{L}\p{N}]+"
NON_WHITESPACE_PATTERN = r"[^ \t\n\r\f]+"

# BM25 parameters: K1 controls term frequency saturation and B controls document length normalization.
K1 = 1.2
B = 0.75


def resolve_tokenizer(tokenizer: str) -> Tokenizer:
    """Validate and return a tokenizer name. ``default`` is an alias for ``simple``."""
    name = "simple" if tokenizer == "default" else tokenizer
    if name not in get_args(Tokenizer):
        raise ValueError(
            f"tokenizer must be one of {get_args(Tokenizer)}, not {tokenizer!r}"
        )
    return name


def tokenize(column: str, tokenizer: str = "simple") -> Column:
    """Split a text column into an ordered array of tokens. Null or empty text produces an empty array.

    ``simple`` extracts alphanumeric sequences from the lowercased text, ``whitespace`` preserves
    case and punctuation, and ``raw`` treats the whole text as one token.
    """
    text = f"coalesce({quoted(column)}, '')"
    match resolve_tokenizer(tokenizer):
        case "simple":
            return F.regexp_extract_all(
                F.expr(f"lower({text})"), F.lit(ALPHANUMERIC_PATTERN), 0
            )
        case "whitespace":
            return F.regexp_extract_all(F.expr(text), F.lit(NON_WHITESPACE_PATTERN), 0)
        case "raw":
            return F.expr(f"array_remove(array({text}), '')")


def inverse_document_frequency(doc_freq: str, num_docs: str) -> Column:
    """Compute the IDF of a term found in ``doc_freq`` of ``num_docs`` documents. Both arguments are SQL expressions."""
    return F.expr(f"ln(1 + ({num_docs} - {doc_freq} + 0.5D) / ({doc_freq} + 0.5D))")


def term_weight(term_freq: str, doc_length: str, avg_doc_length: str) -> Column:
    """Compute the BM25 term frequency weight. All arguments are SQL expressions, and lengths are in tokens."""
    return F.expr(
        f"{K1 + 1}D * {term_freq} / ({term_freq} + {K1}D * ({1 - B}D + {B}D * {doc_length} / {avg_doc_length}))"
    )
