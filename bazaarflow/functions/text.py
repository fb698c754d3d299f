"""Tokenizing catalog text and queries for search."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A token: letters, digits and underscores, joined by single dots or apostrophes.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+(?:[.'][\p{L}\p{N}_]+)*"


def tokens(text: Column) -> Column:
    """Lower-cased tokens of a text, in order; null text gives null."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def bag_tokens(texts: Column) -> Column:
    """Tokens of an array of texts, as one bag."""
    return F.flatten(F.transform(texts, lambda t: F.coalesce(tokens(t), F.array().cast("array<string>"))))
