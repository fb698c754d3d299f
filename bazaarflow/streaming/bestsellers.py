"""Each day's most-bought products, kept up to date from the order stream.

Of repeated messages of an order only the earliest counts, in whatever order
they arrive. The state store holds that one per order; if an earlier message
turns up, the stream takes back what the order counted for before. Changes are
summed per day and product and appended to a log split by day. A micro-batch
then ranks anew only the days that it changed and appends their lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from bazaarflow.functions.numbers import int_from_text
from bazaarflow.functions.times import parse_iso_utc
from bazaarflow.streaming.common import read_committed, start, write_batch
from bazaarflow.streaming.counts import line_ids, ok_orders

# An order counts as its day and product ids, like "2026-03-01:12,12,40"; empty without a readable time.
ORDER = "at bigint, partition int, offset bigint, counted string"


def earliest_message(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep an order's earliest message; emit what it adds, and what a message held before it no longer does."""
    held = state.get if state.exists else None
    best = held
    for batch in batches:
        rows = batch[["at", "partition", "offset", "counted"]].itertuples(index=False, name=None)
        best = min([*rows, *([best] if best else [])], key=lambda m: m[:3])
    if best != held:
        state.update((int(best[0]), int(best[1]), int(best[2]), best[3]))
        changes = [(best[3], 1)] + ([(held[3], -1)] if held else [])
        yield pd.DataFrame(changes, columns=["counted", "sign"])


def bestsellers_stream(stream: DataFrame, registry: DataFrame, counts: str, lists: str, checkpoint: str, k: int = 10,
                       available_now: bool = True) -> StreamingQuery:
    """Keep the ``k`` most-bought products of every day, by the day on which an order was placed."""
    orders = ok_orders(stream, registry)
    day = F.to_date(parse_iso_utc(F.try_variant_get(F.col("record"), "$.timestamp", "string"))).cast("string")
    products = F.array_join(F.array_compact(F.transform(line_ids(F.col("record")), int_from_text)), ",")
    messages = orders.select(
        F.try_variant_get(F.col("record"), "$.order_id", "string").alias("order_id"), F.unix_micros("timestamp").alias("at"),
        "partition", "offset", F.coalesce(F.concat(day, F.lit(":"), F.coalesce(products, F.lit(""))), F.lit("")).alias("counted"))
    changes = messages.groupBy("order_id").applyInPandasWithState(
        earliest_message, "counted string, sign int", ORDER, "update", GroupStateTimeout.NoTimeout)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parts = F.split("counted", ":")
        lines = batch.filter("counted != ''").select("sign", parts[0].cast("date").alias("day"), F.explode(F.split(parts[1], ",")).alias("id"))
        moved = (lines.filter("id != ''").groupBy("day", F.col("id").cast("int").alias("product_id"))
                 .agg(F.sum("sign").alias("lines")).filter("lines != 0"))
        write_batch(moved, counts, batch_id, ("day",))
        log = read_committed(batch.sparkSession, counts, COUNTS, partition_ddl="day date").filter(F.col("batch_id") <= batch_id)
        changed = log.filter(F.col("batch_id") == batch_id).select("day").distinct()
        write_batch(ranked(log.join(changed, "day", "left_semi"), k).union(
            changed.select("day", F.lit(0), F.lit(None).cast("int"), F.lit(None).cast("long"))), lists, batch_id)

    return start(changes, checkpoint, handle, available_now=available_now, output_mode="update")


COUNTS = "product_id int, lines bigint"
LISTS = "day date, rank int, product_id int, lines bigint"


def ranked(changes: DataFrame, k: int) -> DataFrame:
    """The ``k`` products with the most lines of each day, ties to the lower id, from summed changes."""
    totals = changes.groupBy("day", "product_id").agg(F.sum("lines").alias("lines")).filter("lines > 0")
    order = Window.partitionBy("day").orderBy(F.desc("lines"), "product_id")
    return totals.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("day", "rank", "product_id", "lines")


def current_bestsellers(spark: SparkSession, lists: str) -> DataFrame:
    """The newest list of every day. Rank 0 only marks a day's newest version, which may be empty."""
    log = read_committed(spark, lists, LISTS)
    newest = log.filter("rank = 0").groupBy("day").agg(F.max("batch_id").alias("batch_id"))
    return log.join(newest, ["day", "batch_id"]).filter("rank > 0").select("day", "rank", "product_id", "lines")
