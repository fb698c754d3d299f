"""Naming metric series by their label sets."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, functions as F


def labels_text(labels: Column) -> Column:
    """The label map as ``k="v",...`` sorted by key."""
    entries = F.array_sort(F.map_entries(labels))
    pairs = F.transform(entries, lambda e: F.concat(e["key"], F.lit('="'), e["value"], F.lit('"')))
    return F.array_join(pairs, ",")


def series_name(metric: Column, labels: Column) -> Column:
    """``metric{k="v",...}`` with labels sorted by key."""
    return F.concat(metric, F.lit("{"), F.coalesce(labels_text(labels), F.lit("")), F.lit("}"))


def without_labels(labels: Column, dropped: Iterable[str]) -> Column:
    """The label map without the given keys."""
    names = F.array(*[F.lit(d) for d in dropped])
    return F.map_filter(labels, lambda k, v: ~F.array_contains(names, k))


def label_value(labels: Column, key: str) -> Column:
    """A label's value, with a missing label read as the empty string."""
    return F.coalesce(F.element_at(labels, F.lit(key)), F.lit(""))
