"""Global positions over a total order, computed without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one
task. Here the rows are range-sorted across many partitions instead; each
row takes its index within its partition from ``monotonically_increasing_id``
and adds the number of rows in earlier partitions. The per-partition counts
are one row per partition, so broadcasting them is bounded by the partition
count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from bazaarflow.session import checkpoint_root

_LOW_BITS = 33


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position following ``order`` (which should be total)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    tagged = (df.orderBy(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    # Materialize once: the ids must not be recomputed after the counts.
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _LOW_BITS)
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + local + 1).cast("bigint"))
            .drop("_pid", "_mid", "_off"))


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order`` with their position.

    The limit runs as a per-partition top-k followed by a merge of at most
    ``k`` rows per partition, so only the kept rows are ranked.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
