"""Joining events with the value that was in force at their time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

MICROS = 1_000_000


def in_force(events: DataFrame, versions: DataFrame, key: str, time: str, since: str, value: str,
             bucket_s: int = 3600) -> DataFrame:
    """``events`` with the ``value`` of the latest version of their ``key`` that began at or before ``time``.

    ``versions`` has one row per ``key`` and ``since``. Time is cut into buckets.
    For each key and bucket that has events, a short list holds the version
    carried in from earlier buckets and those that begin within it. Events meet
    that list by an equality join, one row each, so the events of a very common
    key spread over its buckets and Spark can split what is still large. Only
    the lists of a key are sorted together, never its events. Events without a
    key or time, and those before the first version, get null.
    """
    def bucket(at: str) -> Column:
        return F.floor(F.unix_micros(at) / (bucket_s * MICROS))

    placed = events.withColumn("_bucket", bucket(time))
    version = F.struct(F.col(since).alias("since"), F.col(value).alias("value"))
    begun = versions.filter(F.col(since).isNotNull()).select(key, bucket(since).alias("_bucket"), version.alias("_version"))
    asked = placed.select(key, "_bucket").withColumn("_version", F.lit(None).cast(begun.schema["_version"].dataType))
    own = (asked.union(begun).filter(F.col(key).isNotNull() & F.col("_bucket").isNotNull())
           .groupBy(key, "_bucket").agg(F.sort_array(F.collect_list("_version")).alias("_own")))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.last(F.try_element_at("_own", F.lit(-1)), ignorenulls=True).over(earlier)
    lists = own.select(key, "_bucket", F.concat(F.array_compact(F.array(carried)), "_own").alias("_versions"))
    held = F.filter("_versions", lambda v: v["since"] <= F.col(time))
    return (placed.join(lists, [key, "_bucket"], "left")
            .withColumn(value, F.try_element_at(held, F.lit(-1))["value"]).drop("_bucket", "_versions"))
