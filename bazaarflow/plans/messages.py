"""Jobs over the raw topic log and the contract registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from bazaarflow.operators import contracts, messages
from bazaarflow.sources.tables import load_table


def decoded_topic_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.decode_messages(load_table(spark, tables_dir, "topic_log"),
                                    load_table(spark, tables_dir, "contract_registry"))


def message_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome, resolved contract and payload of every framed message."""
    return messages.message_outcomes(decoded_topic_log(spark, tables_dir))


def record_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contract violation of each decodable framed message."""
    return messages.record_violations(decoded_topic_log(spark, tables_dir))


def latest_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest registered contract of each subject."""
    return contracts.latest_contracts(load_table(spark, tables_dir, "contract_registry"))


def decoded_topic(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    log = load_table(spark, tables_dir, "topic_log").where(F.col("topic") == topic)
    return messages.decode_messages(log, load_table(spark, tables_dir, "contract_registry"))


def quarantined_messages(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    """Messages of ``topic`` that a consumer must set aside, with the reason.

    Undecodable, invalid, unknown-contract and badly framed messages are
    quarantined; tombstones are skipped and are not listed.
    """
    from bazaarflow.operators.messages import split_malformed
    _, bad = split_malformed(decoded_topic(spark, tables_dir, topic))
    return bad.select("topic", "partition", "offset", "timestamp", "schema_id", "reason", "errors")


def order_archive_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order messages the archive rejects, with their outcome and violations."""
    return quarantined_messages(spark, tables_dir, "orders")


def topic_health_hourly(spark: SparkSession, tables_dir: str, late_s: float = 3600) -> DataFrame:
    """Volume, tombstones, bad, repeated and late messages of every topic and hour."""
    return messages.hourly_health(load_table(spark, tables_dir, "topic_log"),
                                  load_table(spark, tables_dir, "contract_registry"), late_s)
