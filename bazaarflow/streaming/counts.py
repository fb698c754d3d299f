"""Running purchase counts from the order stream.

Counts live in Spark's state store, checkpointed with the query. Each
micro-batch emits only the keys whose counts changed (update mode); they are
appended to a change log partitioned by batch, and the current counts are
the newest row per key. Appending changes instead of rewriting a table keeps
each batch's write proportional to what changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from bazaarflow.functions.numbers import int_from_text
from bazaarflow.operators.messages import decode_messages
from bazaarflow.streaming.common import read_committed, start, write_batch


def ok_orders(stream: DataFrame, registry: DataFrame) -> DataFrame:
    decoded = decode_messages(stream.where(F.col("topic") == "orders"), registry)
    return decoded.where(F.col("outcome") == "ok")


def line_ids(record: Column) -> Column:
    """The product id of each line of an order record, as written."""
    items = F.try_variant_get(record, "$.items", "array<variant>")
    return F.transform(items, lambda e: F.try_variant_get(e, "$.product_id", "string"))


def _line_ids(ok: DataFrame) -> DataFrame:
    return ok.select(F.try_variant_get(F.col("record"), "$.customer_id", "string").alias("customer_id"),
                     line_ids(F.col("record")).alias("ids"))


def items_purchased_stream(stream: DataFrame, registry: DataFrame, changes: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Keep lines bought per customer; every ok order message counts."""
    lines = _line_ids(ok_orders(stream, registry))
    counts = (lines.where(F.col("ids").isNotNull() & (F.size("ids") > 0))
              .groupBy("customer_id").agg(F.sum(F.size("ids")).cast("bigint").alias("items_purchased")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, changes, batch_id)

    return start(counts, checkpoint, handle, available_now=available_now, output_mode="update")


def product_counts_stream(stream: DataFrame, registry: DataFrame, changes: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep lines bought per customer and integer product id."""
    lines = _line_ids(ok_orders(stream, registry))
    typed = lines.select(F.col("customer_id").alias("user_id"), F.explode("ids").alias("pid"))
    counts = (typed.select("user_id", int_from_text(F.col("pid")).alias("product_id"))
              .where(F.col("product_id").isNotNull())
              .groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("product_cnt")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, changes, batch_id)

    return start(counts, checkpoint, handle, available_now=available_now, output_mode="update")


def current_counts(spark: SparkSession, changes: str, keys: list[str], value: str, schema: str) -> DataFrame:
    """The newest count per key from a change log."""
    log = read_committed(spark, changes, schema)
    latest = log.groupBy(*keys).agg(F.max_by(value, "batch_id").alias(value))
    return latest
