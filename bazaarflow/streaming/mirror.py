"""Copying allow-listed topics byte for byte to a second location."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from bazaarflow.streaming.common import start

MIRRORED_TOPICS = ("items", "filtered-items", "orders", "client-search", "analytic-topic", "recommendations")


def mirror_topics(stream: DataFrame, sink: str, checkpoint: str,
                  topics: tuple[str, ...] = MIRRORED_TOPICS, available_now: bool = True) -> StreamingQuery:
    """Copy every record of ``topics`` unchanged, tombstones and null keys included.

    The file sink commits each micro-batch with the checkpoint, so a restart
    neither loses nor repeats records.
    """
    picked = stream.where(F.col("topic").isin(*topics)).select(
        "topic", "partition", "offset", "timestamp", "key", "value")
    return start(picked, checkpoint, sink=sink, available_now=available_now, partition_by=("topic",))
