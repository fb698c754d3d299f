"""Strict text-to-number conversions that never fail."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def int_from_text(text: Column) -> Column:
    """A 32-bit integer when the text is an optionally signed decimal
    integer in range, else null. Spaces or other characters give null."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))
