"""Streaming jobs run over the tables read as streams.

Each job starts its stream over the table with a fresh checkpoint
under the session's checkpoint directory, processes everything available,
and returns what its sink holds. The same functions in
``bazaarflow.streaming`` run continuously against Kafka or growing folders
when given a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from bazaarflow.session import run_folder
from bazaarflow.sources.tables import load_table, stream_table, table_path
from bazaarflow.sources.topics import ENVELOPE_SCHEMA, read_topic
from bazaarflow.streaming import archive, bestsellers, counts, indexing, metrics as metric_streams, mirror, moderation, search_index, series_alerts
from bazaarflow.streaming.common import path_exists, read_committed, read_or_empty, run_to_end


def _topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_table(spark, tables_dir, "topic_log", ENVELOPE_SCHEMA)


def _registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "contract_registry")


def topic_mirror(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mirrored copy of the six allow-listed topics."""
    folder = run_folder(spark, "topic_mirror")
    run_to_end(mirror.mirror_topics(_topic_stream(spark, tables_dir), f"{folder}/mirror", f"{folder}/checkpoint"))
    copied = spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{folder}/mirror")
    return copied.select("topic", "partition", "offset", "timestamp", "key", "value")


def order_archive_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order archive written from the order stream."""
    folder = run_folder(spark, "order_archive")
    run_to_end(archive.archive_orders(_topic_stream(spark, tables_dir), _registry(spark, tables_dir),
                                      f"{folder}/archive", f"{folder}/quarantine", f"{folder}/checkpoint"))
    if not path_exists(spark, f"{folder}/archive"):
        return spark.createDataFrame([], archive.ARCHIVE_DDL)
    return archive.read_archive(spark, f"{folder}/archive")


def order_archive_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, lines and files of every customer in the archive once its small files are merged."""
    folder = run_folder(spark, "merged_archive")
    run_to_end(archive.archive_orders(_topic_stream(spark, tables_dir), _registry(spark, tables_dir),
                                      f"{folder}/archive", f"{folder}/quarantine", f"{folder}/checkpoint"))
    archive.merge_archive(spark, f"{folder}/archive")
    orders = archive.read_archive(spark, f"{folder}/archive", with_file=True)
    per_file = orders.groupBy("customer_id", "file").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.when(F.col("items").isNotNull(), F.size("items")).otherwise(0)).alias("lines"))
    return per_file.groupBy("customer_id").agg(F.sum("orders").alias("orders"), F.sum("lines").alias("lines"),
                                               F.count(F.lit(1)).alias("files"))


def items_purchased_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running lines bought per customer, after the whole order stream."""
    folder = run_folder(spark, "items_purchased")
    run_to_end(counts.items_purchased_stream(_topic_stream(spark, tables_dir), _registry(spark, tables_dir),
                                             f"{folder}/changes", f"{folder}/checkpoint"))
    return counts.current_counts(spark, f"{folder}/changes", ["customer_id"], "items_purchased",
                                 "customer_id string, items_purchased bigint")


def product_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running lines per customer and product, after the whole order stream."""
    folder = run_folder(spark, "product_counts")
    run_to_end(counts.product_counts_stream(_topic_stream(spark, tables_dir), _registry(spark, tables_dir),
                                            f"{folder}/changes", f"{folder}/checkpoint"))
    return counts.current_counts(spark, f"{folder}/changes", ["user_id", "product_id"], "product_cnt",
                                 "user_id string, product_id int, product_cnt bigint")


def daily_bestsellers_stream(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each day's ``k`` most-bought products, after the whole order stream."""
    folder = run_folder(spark, "bestsellers")
    run_to_end(bestsellers.bestsellers_stream(_topic_stream(spark, tables_dir), _registry(spark, tables_dir),
                                              f"{folder}/counts", f"{folder}/lists", f"{folder}/checkpoint", k))
    return bestsellers.current_bestsellers(spark, f"{folder}/lists")


ORDER_INDEX = ("doc_id string, record_time timestamp, order_id string, customer_id string, state string, "
               "timestamp string, items array<struct<product_id:string,name:string,sku:string,brand:string,"
               "category:string,index:string,store_id:string,description:string>>, partition int, offset bigint")
SEARCH_INDEX = ("doc_id string, record_time timestamp, type string, user_id string, query string, "
                "timestamp string, partition int, offset bigint")
RECOMMENDATION_INDEX = ("doc_id string, record_time timestamp, user_id string, product_id bigint, "
                        "payload string, partition int, offset bigint")


def _index(spark, folder, ddl):
    df = read_or_empty(spark, f"{folder}/index", ddl)
    return df.drop("partition", "offset")


def order_index_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order document index loaded from the order stream."""
    folder = run_folder(spark, "order_index")
    run_to_end(indexing.index_topic(_topic_stream(spark, tables_dir), _registry(spark, tables_dir), "orders",
                                    f"{folder}/index", f"{folder}/checkpoint"))
    return _index(spark, folder, ORDER_INDEX)


def search_event_index_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search event index loaded from the client-search stream."""
    folder = run_folder(spark, "search_index")
    run_to_end(indexing.index_topic(_topic_stream(spark, tables_dir), _registry(spark, tables_dir),
                                    "client-search", f"{folder}/index", f"{folder}/checkpoint"))
    return _index(spark, folder, SEARCH_INDEX)


def recommendation_index_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recommendation index loaded from bare JSON messages."""
    folder = run_folder(spark, "recommendation_index")
    run_to_end(indexing.index_schemaless(_topic_stream(spark, tables_dir), f"{folder}/index",
                                         f"{folder}/checkpoint"))
    return _index(spark, folder, RECOMMENDATION_INDEX)


PASSED = "partition int, offset bigint, timestamp timestamp, key binary, product_id string, name string, value binary"


def catalog_moderation_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product messages that passed moderation, framed for the filtered-items topic."""
    folder = run_folder(spark, "moderation")
    sinks = {name: f"{folder}/{name}" for name in ("passed", "blocked", "quarantine", "topic")}
    run_to_end(moderation.moderate_stream(_topic_stream(spark, tables_dir), _registry(spark, tables_dir),
                                          table_path(tables_dir, "stop_list"), sinks, f"{folder}/checkpoint"))
    return read_committed(spark, sinks["passed"], PASSED).drop("batch_id")


FILTERED_INDEX = ("doc_id string, record_time timestamp, product_id string, name string, description string, "
                  "price struct<amount:double,currency:string>, category string, brand string, "
                  "stock struct<available:bigint,reserved:bigint>, sku string, tags array<string>, "
                  "specifications struct<weight:string,dimensions:string,battery_life:string,water_resistance:string>, "
                  "created_at string, updated_at string, index string, store_id string, partition int, offset bigint")


def _filtered_topic(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame | None:
    """The filtered-items topic as a stream, after moderation has written it; None if nothing passed."""
    sinks = {name: f"{folder}/{name}" for name in ("passed", "blocked", "quarantine", "topic")}
    run_to_end(moderation.moderate_stream(_topic_stream(spark, tables_dir), _registry(spark, tables_dir),
                                          table_path(tables_dir, "stop_list"), sinks, f"{folder}/moderated"))
    return read_topic(spark, sinks["topic"], streaming=True) if path_exists(spark, sinks["topic"]) else None


def filtered_items_index_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document index of moderated products, loaded from the filtered-items topic that moderation writes."""
    folder = run_folder(spark, "filtered_items")
    topic = _filtered_topic(spark, tables_dir, folder)
    if topic is not None:
        run_to_end(indexing.index_topic(topic, _registry(spark, tables_dir), "filtered-items", f"{folder}/index", f"{folder}/indexed"))
    return _index(spark, folder, FILTERED_INDEX)


def search_index_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored search index of the products that passed moderation."""
    folder = run_folder(spark, "product_terms")
    topic = _filtered_topic(spark, tables_dir, folder)
    if topic is not None:
        run_to_end(search_index.index_products(topic, _registry(spark, tables_dir), f"{folder}/index", f"{folder}/indexed"))
    return search_index.read_index(spark, f"{folder}/index")


def messages_in_rate_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages-in rates per topic computed from the samples read as a stream."""
    folder = run_folder(spark, "messages_in_rate")
    run_to_end(metric_streams.rate_stream(
        stream_table(spark, tables_dir, "metric_samples"), "kafka_server_brokertopicmetrics_messagesin_total",
        ("instance",), f"{folder}/changes", f"{folder}/checkpoint"))
    return metric_streams.current_rates(spark, f"{folder}/changes")


def broker_count_alert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker-count alert states computed from the samples read as a stream."""
    folder = run_folder(spark, "broker_count_alert")
    run_to_end(metric_streams.broker_count_stream(
        stream_table(spark, tables_dir, "metric_samples"), f"{folder}/values", f"{folder}/states",
        f"{folder}/checkpoint"))
    return metric_streams.current_alert_states(spark, f"{folder}/states", f"{folder}/values")





def broker_down_alert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker-down alert states, one per broker and time, computed from the samples read as a stream."""
    folder = run_folder(spark, "broker_down_alert")
    run_to_end(series_alerts.series_alert_stream(stream_table(spark, tables_dir, "metric_samples"), folder, f"{folder}/checkpoint"))
    return series_alerts.current_series_states(spark, folder)
