"""Archiving decoded orders as JSON lines grouped by customer.

Customers are dealt by a hash of the exact id over bucket folders, so one
customer's orders are read from one bucket without the rest, whatever the id
looks like. Every micro-batch commits its own files, which makes a replay after
a failure exactly-once. Messages that are not ``ok`` go to a quarantine with
their outcome as the reason; tombstones are skipped.

``merge_archive`` gathers the files of many micro-batches into a segment of few
files. A segment takes in earlier ones that are not larger than what it already
holds, so their number grows with the logarithm of the archive and each order is
rewritten that often. Nothing is overwritten or deleted: a segment counts from
its record on, and readers then leave out the batches and segments that it covers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from bazaarflow.operators import contracts
from bazaarflow.operators.messages import decode_messages
from bazaarflow.streaming.common import EXACT_TIMES, read_committed, read_or_empty, start, write_batch

BUCKETS = 32
# Offsets of a topic partition that one task writes for a bucket.
OFFSETS_PER_FILE = 100_000
# Orders for which a segment has one more bucket; its files hold about as many, and at most about twice that.
ROWS_PER_BUCKET = 100_000
SEGMENTS = "_segments"


def bucket_of(customer: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(customer), F.lit(buckets)).cast("int")


def archive_rows(decoded: DataFrame, registry_contracts: list[contracts.Contract]) -> DataFrame:
    """Decoded ``ok`` orders typed by the orders contract, with their envelope."""
    schema = contracts.record_schema(contracts.newest(registry_contracts, "orders-value"))
    ok = decoded.where(F.col("outcome") == "ok").withColumn("o", F.from_json("payload", schema))
    return ok.select("o.order_id", "o.customer_id", "o.items", "o.email", "o.order_date", "o.state",
                     "o.timestamp", "partition", "offset", F.col("timestamp").alias("envelope_ts"))


def archive_orders(stream: DataFrame, registry: DataFrame, archive: str, quarantine: str, checkpoint: str,
                   offsets_per_file: int = OFFSETS_PER_FILE, available_now: bool = True) -> StreamingQuery:
    """Stream order messages into the archive, quarantining the bad ones."""
    loaded = contracts.load_contracts(registry)
    decoded = decode_messages(stream.where(F.col("topic") == "orders"), registry)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            rows = archive_rows(batch, loaded)
            rows = rows.withColumn("bucket", bucket_of(F.col("customer_id"), BUCKETS)).repartition(
                int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                "bucket", "partition", F.floor(F.col("offset") / offsets_per_file))
            write_batch(rows, archive, batch_id, ("bucket",), fmt="json")
            bad = (batch.where(~F.col("outcome").isin("ok", "tombstone"))
                   .select("topic", "partition", "offset", "timestamp", "key", "value",
                           F.col("outcome").alias("reason"), "errors"))
            write_batch(bad, quarantine, batch_id)
        finally:
            batch.unpersist()

    return start(decoded, checkpoint, handle, available_now=available_now)


ARCHIVE_DDL = ("order_id string, customer_id string, items array<struct<product_id:string,name:string,"
               "sku:string,brand:string,category:string,index:string,store_id:string,description:string>>, "
               "email string, order_date string, state string, timestamp string, partition int, offset bigint, "
               "envelope_ts timestamp")


ARCHIVE_COLUMNS = ["order_id", "customer_id", "items", "email", "order_date", "state", "timestamp",
                   "partition", "offset", "envelope_ts"]


SEGMENT = "segment string, first_batch bigint, last_batch bigint, buckets int, orders bigint"


def _segments(spark: SparkSession, archive: str) -> list:
    """The segments in use, oldest first: those that no later one covers."""
    found = read_or_empty(spark, f"{archive}/{SEGMENTS}/records", SEGMENT).collect()
    kept = []
    for s in sorted(found, key=lambda s: (-s.last_batch, s.first_batch)):
        if not kept or s.last_batch < kept[-1].first_batch:
            kept.append(s)
    return kept[::-1]


def _batches(spark: SparkSession, archive: str, after: int) -> DataFrame:
    """Orders of the micro-batches after the last merged one."""
    rows = read_committed(spark, archive, ARCHIVE_DDL, fmt="json", partition_ddl="bucket int", with_file=True)
    return rows.where(F.col("batch_id") > after)


def _segment(spark: SparkSession, archive: str, name: str) -> DataFrame:
    rows = spark.read.schema(f"{ARCHIVE_DDL}, bucket int").options(**EXACT_TIMES).json(f"{archive}/{SEGMENTS}/{name}")
    return rows.withColumn("file", F.input_file_name())


def read_archive(spark: SparkSession, archive: str, customer: str | None = None, with_file: bool = False) -> DataFrame:
    """Read the whole archive, or one customer's orders from the bucket folders that can hold them.

    ``with_file`` adds the ``file`` that holds each order.
    """
    columns = ARCHIVE_COLUMNS + ["file"] * with_file
    segments = _segments(spark, archive)
    last = segments[-1].last_batch if segments else -1
    parts = [(_batches(spark, archive, last), BUCKETS)] + [(_segment(spark, archive, s.segment), s.buckets) for s in segments]
    found = None
    for rows, buckets in parts:
        if customer is not None:
            rows = rows.where((F.col("bucket") == bucket_of(F.lit(customer), buckets)) & (F.col("customer_id") == customer))
        rows = rows.select(*columns)
        found = rows if found is None else found.union(rows)
    return found


def merge_archive(spark: SparkSession, archive: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> bool:
    """Merge the micro-batches since the last merge into a segment; false if there are none.

    The stream may go on meanwhile. A merge that fails leaves no record, so
    the archive stays as it was.
    """
    segments = _segments(spark, archive)
    after = segments[-1].last_batch if segments else -1
    fresh = _batches(spark, archive, after)
    size = fresh.agg(F.count(F.lit(1)).alias("orders"), F.min("batch_id").alias("first"), F.max("batch_id").alias("last")).first()
    if not size["orders"]:
        return False
    rows, orders, first = fresh.where(F.col("batch_id") <= size["last"]).select(*ARCHIVE_COLUMNS), size["orders"], size["first"]
    while segments and segments[-1].orders <= orders:
        taken = segments.pop()
        rows, orders, first = rows.union(_segment(spark, archive, taken.segment).select(*ARCHIVE_COLUMNS)), orders + taken.orders, taken.first_batch
    buckets = max(BUCKETS, -(-orders // rows_per_bucket))
    # A bucket is one file, unless a customer with very many orders makes it too large for one task.
    placed = rows.withColumn("bucket", bucket_of(F.col("customer_id"), buckets))
    files = placed.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / (2 * rows_per_bucket)).alias("files"))
    name = uuid.uuid4().hex
    (placed.join(F.broadcast(files), "bucket").withColumn("file", F.pmod(F.xxhash64("partition", "offset"), "files"))
     .repartition(buckets, "bucket", "file").drop("file", "files").sortWithinPartitions("bucket", "customer_id", "partition", "offset")
     .write.partitionBy("bucket").options(**EXACT_TIMES).json(f"{archive}/{SEGMENTS}/{name}"))
    record = spark.createDataFrame([(name, first, size["last"], buckets, orders)], SEGMENT)
    record.coalesce(1).write.mode("append").parquet(f"{archive}/{SEGMENTS}/records")
    return True
