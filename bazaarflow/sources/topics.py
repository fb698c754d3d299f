"""Topics: append-only message logs with Kafka's envelope columns.

A topic is read either from Kafka or from a folder of Parquet files with the
envelope columns ``topic, partition, offset, timestamp, key, value``. Both
are written the same way, so jobs do not care which one they are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

ENVELOPE_SCHEMA = StructType([
    StructField("topic", StringType()), StructField("partition", IntegerType()),
    StructField("offset", LongType()), StructField("timestamp", TimestampType()),
    StructField("key", BinaryType()), StructField("value", BinaryType()),
])


def read_topic(spark: SparkSession, source: str, streaming: bool = False, fmt: str = "parquet",
               topics: tuple[str, ...] | None = None, **options: str) -> DataFrame:
    """Scan a topic from its earliest record.

    ``fmt='kafka'`` reads brokers named in ``options`` (``kafka.bootstrap.servers``)
    and subscribes to ``topics``; the default reads a Parquet folder. Topics
    with few partitions can be read in more tasks with the Kafka source's
    ``minPartitions`` option, which splits offset ranges without a shuffle.
    """
    if fmt == "kafka":
        reader = spark.readStream if streaming else spark.read
        reader = reader.format("kafka").option("startingOffsets", "earliest")
        if topics:
            reader = reader.option("subscribe", ",".join(topics))
        for k, v in options.items():
            reader = reader.option(k, v)
        return reader.load().select(*[f.name for f in ENVELOPE_SCHEMA.fields])
    reader = (spark.readStream if streaming else spark.read).schema(ENVELOPE_SCHEMA)
    for k, v in options.items():
        reader = reader.option(k, v)
    df = reader.parquet(source)
    return df.where(F.col("topic").isin(*topics)) if topics else df


def write_topic(df: DataFrame, target: str, fmt: str = "parquet", mode: str = "append", **options: str) -> None:
    """Append records (``topic, key, value`` at least) to a topic folder or Kafka."""
    if fmt == "kafka":
        writer = df.select("topic", "key", "value").write.format("kafka")
        for k, v in options.items():
            writer = writer.option(k, v)
        writer.save()
        return
    df.write.mode(mode).partitionBy("topic").parquet(target)
