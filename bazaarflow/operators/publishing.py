"""Publishing records to topics: framed under a contract, or as bare JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from bazaarflow.functions.framing import frame
from bazaarflow.operators import contracts
from bazaarflow.operators.sizing import computed_once


def framed_records(df: DataFrame, contract: contracts.Contract, topic: str, key: str | None = None) -> DataFrame:
    """Each row as a framed record of ``topic`` with its contract violations.

    Columns ``topic, key, value, schema_id, errors`` plus the original
    columns. The record is the row's JSON (null fields left out); ``key`` is
    the UTF-8 bytes of the named column, or null.
    """
    text = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    staged = df.select("*", text.alias("_json")).withColumn("_rec", F.parse_json("_json"))
    key_col = F.encode(F.col(key), "UTF-8") if key else F.lit(None).cast("binary")
    return computed_once(staged.select(
        "*", F.lit(topic).alias("topic"), key_col.alias("key"),
        frame(F.lit(contract.schema_id), F.col("_json")).alias("value"),
        F.lit(contract.schema_id).cast("int").alias("schema_id"),
        contracts.contract_errors("_rec", contract).alias("errors")).drop("_json", "_rec"))


def split_published(records: DataFrame, key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(publishable, quarantined with ``reason``): missing keys and violations are quarantined."""
    reason = F.when(F.col("errors").isNull(), "invalid").when(F.size("errors") > 0, "invalid")
    if key:
        reason = F.when(F.col(key).isNull(), "missing key").otherwise(reason)
    tagged = records.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def bare_json_records(df: DataFrame, topic: str) -> DataFrame:
    """Each row as an unkeyed, unframed JSON record of ``topic``."""
    return df.select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
                     F.encode(F.to_json(F.struct(*[F.col(c) for c in df.columns])), "UTF-8").alias("value"))


def conform(df: DataFrame, schema) -> DataFrame:
    """Impose a schema by position: rename each column and cast it to the target type."""
    fields = schema.fields
    if len(fields) != len(df.columns):
        raise ValueError("the schema and the table have different numbers of columns")
    return df.select(*[F.col(f"`{c}`").cast(f.dataType).alias(f.name) for c, f in zip(df.columns, fields)])


def assign_offsets(records: DataFrame, partitions: int, order: list, start_offsets: DataFrame | None = None) -> DataFrame:
    """Place records in topic partitions and number them, as a broker would.

    A keyed record goes to the partition given by a hash of its key; an
    unkeyed one is spread by a hash of its value. Offsets count from 0 (or
    from ``start_offsets``: ``partition, next_offset``) in ``order`` within
    each partition. Numbering uses a global range sort and per-partition
    starting positions, so no partition is ranked in a single task.
    """
    from bazaarflow.operators.ranking import with_position
    routed = records.withColumn("partition", F.pmod(
        F.xxhash64(F.coalesce(F.col("key"), F.col("value"))), F.lit(partitions)).cast("int"))
    placed = with_position(routed, [F.col("partition"), *order], "_pos")
    first = placed.groupBy("partition").agg(F.min("_pos").alias("_first"))
    if start_offsets is not None:
        first = first.join(start_offsets, "partition", "left")
    else:
        first = first.withColumn("next_offset", F.lit(0).cast("bigint"))
    first = first.select("partition", "_first", F.coalesce("next_offset", F.lit(0).cast("bigint")).alias("_base"))
    # One row per topic partition.
    numbered = placed.join(F.broadcast(first), "partition")
    return numbered.withColumn("offset", (F.col("_base") + F.col("_pos") - F.col("_first")).cast("bigint")) \
        .drop("_pos", "_first", "_base")
