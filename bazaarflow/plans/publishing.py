"""Jobs that publish analytics results to topics and load them into indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from bazaarflow.operators.moderation import append_blocked_ids
from bazaarflow.operators.publishing import assign_offsets
from bazaarflow.plans import catalog, orders, search
from bazaarflow.session import run_folder
from bazaarflow.sources.tables import load_table
from bazaarflow.sources.topics import ENVELOPE_SCHEMA, read_topic, write_topic
from bazaarflow.streaming.common import read_or_empty
from bazaarflow.streaming.indexing import append_new_documents, recommendation_documents


def next_offsets(spark: SparkSession, topic_dir: str, topic: str) -> DataFrame:
    """``partition`` and ``next_offset`` of a topic, empty before its first record."""
    log = read_or_empty(spark, topic_dir, ENVELOPE_SCHEMA)
    return (log.where(F.col("topic") == topic).groupBy("partition")
            .agg((F.max("offset") + 1).alias("next_offset")))


def _write(spark: SparkSession, rows: DataFrame, topic_dir: str, topic: str, partitions: int, order: list) -> DataFrame:
    """Append rows with ``key`` and ``value`` to a topic after its last offsets; returns what was written."""
    since = next_offsets(spark, topic_dir, topic).collect()
    start = spark.createDataFrame(since, "partition int, next_offset bigint")
    placed = assign_offsets(rows.withColumn("topic", F.lit(topic)), partitions, order, start)
    write_topic(placed.select("topic", "partition", "offset", F.current_timestamp().alias("timestamp"), "key", "value"),
                topic_dir)
    before = F.coalesce("next_offset", F.lit(0).cast("bigint"))
    return (read_topic(spark, topic_dir, topics=(topic,)).join(F.broadcast(start), "partition", "left")
            .where(F.col("offset") >= before).select("topic", "partition", "offset", "timestamp", "key", "value"))


def _unkeyed(rows: DataFrame) -> DataFrame:
    return rows.withColumn("key", F.lit(None).cast("binary"))


def write_customer_ranking(ranked: DataFrame, topic_dir: str) -> DataFrame:
    """Write ranked customers as bare JSON to the analytic-topic topic, in rank order."""
    return _write(ranked.sparkSession, _unkeyed(ranked), topic_dir, "analytic-topic", 1, [F.col("position")])


def write_recommendations(rows: DataFrame, topic_dir: str, index_dir: str) -> DataFrame:
    """Write recommendations to the recommendations topic and load them into the index.

    Records are ordered by user, then count descending, then product id.
    Returns the index after loading.
    """
    published = _write(rows.sparkSession, _unkeyed(rows), topic_dir, "recommendations", 1,
                       [F.col("user_id"), F.desc("product_cnt"), F.col("product_id")])
    append_new_documents(recommendation_documents(published), index_dir)
    return rows.sparkSession.read.parquet(index_dir)


def write_catalog(products: DataFrame, rejected: DataFrame, topic_dir: str, quarantine_dir: str,
                  partitions: int = 3) -> DataFrame:
    """Write product messages to the items topic, keyed by id, and the rejected rows to quarantine."""
    records = _write(products.sparkSession, products.select("key", "value"), topic_dir, "items", partitions,
                     [F.col("key"), F.col("value")])
    rejected.write.mode("append").parquet(quarantine_dir)
    return records


def write_search_events(events: DataFrame, rejected: DataFrame, topic_dir: str, quarantine_dir: str,
                        partitions: int = 3) -> DataFrame:
    """Write framed, unkeyed search events to the client-search topic and the rejected requests to quarantine."""
    records = _write(events.sparkSession, events.select("key", "value", F.col("timestamp").alias("_at")), topic_dir,
                     "client-search", partitions, [F.col("_at"), F.col("value")])
    rejected.write.mode("append").parquet(quarantine_dir)
    return records


def publish_customer_ranking(spark: SparkSession, tables_dir: str, topic_dir: str) -> DataFrame:
    """Rank the customers and write them to the topic; returns its new records."""
    return write_customer_ranking(orders.customer_ranking_publish(spark, tables_dir), topic_dir)


def publish_recommendations(spark: SparkSession, tables_dir: str, topic_dir: str, index_dir: str) -> DataFrame:
    """Compute recommendations, write them to the topic and load them; returns the index."""
    return write_recommendations(orders.recommendation_publish(spark, tables_dir), topic_dir, index_dir)


def publish_catalog(spark: SparkSession, tables_dir: str, topic_dir: str, quarantine_dir: str) -> DataFrame:
    """Write every catalog product with an id to the topic; returns its new records."""
    return write_catalog(catalog.catalog_publish(spark, tables_dir), catalog.catalog_quarantine(spark, tables_dir),
                         topic_dir, quarantine_dir)


def publish_search_events(spark: SparkSession, tables_dir: str, topic_dir: str, quarantine_dir: str) -> DataFrame:
    """Write complete search requests as events to the topic; returns its new records."""
    return write_search_events(search.search_event_publish(spark, tables_dir),
                               search.search_event_quarantine(spark, tables_dir), topic_dir, quarantine_dir)


def _computed(rows: DataFrame, path: str) -> DataFrame:
    """Write rows once, so that the same ones are published and returned."""
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


# The jobs below publish into a fresh folder of their run and return the rows they published.

def published_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ranked customer, written to the analytic-topic topic."""
    folder = run_folder(spark, "customer_ranking")
    ranked = _computed(orders.customer_ranking_publish(spark, tables_dir), f"{folder}/rows")
    write_customer_ranking(ranked, f"{folder}/topics")
    return ranked


def published_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's top products, written to the recommendations topic and loaded into its index."""
    folder = run_folder(spark, "recommendations")
    rows = _computed(orders.recommendation_publish(spark, tables_dir), f"{folder}/rows")
    write_recommendations(rows, f"{folder}/topics", f"{folder}/index")
    return rows


def published_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog product with an id, written to the items topic; the others go to quarantine."""
    folder = run_folder(spark, "catalog")
    products = _computed(catalog.catalog_publish(spark, tables_dir), f"{folder}/rows")
    write_catalog(products, catalog.catalog_quarantine(spark, tables_dir), f"{folder}/topics", f"{folder}/quarantine")
    return products


def published_search_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete search request, written to the client-search topic; the others go to quarantine."""
    folder = run_folder(spark, "search_events")
    events = _computed(search.search_event_publish(spark, tables_dir), f"{folder}/rows")
    write_search_events(events, search.search_event_quarantine(spark, tables_dir), f"{folder}/topics",
                        f"{folder}/quarantine")
    return events


def recorded_stop_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every id ever blocked, with the new ones appended to a durable stop-list table."""
    append_blocked_ids(load_table(spark, tables_dir, "stop_list"), f"{run_folder(spark, 'stop_list')}/blocked")
    return catalog.stop_list_merge(spark, tables_dir)
