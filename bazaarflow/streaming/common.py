"""Helpers shared by the streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


COMMITS = "_committed"


# JSON text keeps only milliseconds of a timestamp unless told otherwise.
EXACT_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = (),
                fmt: str = "parquet") -> None:
    """Write one micro-batch exactly once, without deleting anything.

    Rows land in ``batch_id=<n>/attempt=<id>`` partitions (after
    ``partition_by``); a commit record under ``_committed`` names the
    attempt that finished. A batch already committed is skipped when it is
    replayed after a failure, and files of an attempt that never committed
    are ignored by ``read_committed``.
    """
    spark = df.sparkSession
    if path_exists(spark, f"{path}/{COMMITS}/batch_id={int(batch_id)}"):
        return
    attempt = uuid.uuid4().hex
    (df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")).withColumn("attempt", F.lit(attempt))
     .write.mode("append").partitionBy(*partition_by, "batch_id", "attempt")
     .options(**(EXACT_TIMES if fmt == "json" else {})).format(fmt).save(path))
    (spark.createDataFrame([(int(batch_id), attempt)], "batch_id bigint, attempt string")
     .write.mode("append").partitionBy("batch_id").parquet(f"{path}/{COMMITS}"))


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet") -> DataFrame:
    """Read a folder, or an empty table of ``schema`` before its first write."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).options(**(EXACT_TIMES if fmt == "json" else {})).format(fmt).load(path)


def read_committed(spark: SparkSession, path: str, ddl: str, fmt: str = "parquet",
                   partition_ddl: str = "", with_file: bool = False) -> DataFrame:
    """The committed micro-batches of a sink written by ``write_batch``, with ``batch_id`` and on demand ``file``."""
    extra = f", {partition_ddl}" if partition_ddl else ""
    data = read_or_empty(spark, path, f"{ddl}{extra}, batch_id bigint, attempt string", fmt)
    if with_file:
        data = data.withColumn("file", F.input_file_name())
    commits = read_or_empty(spark, f"{path}/{COMMITS}", "attempt string, batch_id bigint")
    return data.join(commits, ["batch_id", "attempt"], "left_semi").drop("attempt")


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
    return query


def start(df: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None] | None = None,
          available_now: bool = True, trigger_s: int | None = None, output_mode: str = "append",
          sink: str | None = None, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    """Start ``df`` into ``foreachBatch(handler)`` or a file sink at ``sink``."""
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if handler is not None:
        writer = writer.foreachBatch(handler)
    else:
        writer = writer.format(fmt).option("path", sink)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_s:
        writer = writer.trigger(processingTime=f"{trigger_s} seconds")
    return writer.start()
