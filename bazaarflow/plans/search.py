"""Search jobs over the moderated catalog and the search log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from bazaarflow.functions.framing import frame
from bazaarflow.functions.times import parse_iso_utc
from bazaarflow.operators import contracts, moderation, search
from bazaarflow.operators.sizing import computed_once, spread_for_cpu
from bazaarflow.session import checkpoint_root
from bazaarflow.sources.tables import load_table


def moderated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    blocked = moderation.blocked_ids(load_table(spark, tables_dir, "stop_list"))
    return search.latest_documents(load_table(spark, tables_dir, "catalog"), blocked)


def catalog_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings of the moderated catalog: tf and field length per product, field, term."""
    return search.build_postings(moderated_documents(spark, tables_dir))


def product_search(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` products for every distinct query in the search log."""
    docs = moderated_documents(spark, tables_dir)
    return search.search_products(search.build_postings(docs), docs,
                                  load_table(spark, tables_dir, "search_log"), k=k)


def search_field(spark: SparkSession, tables_dir: str, field: str = "name", k: int = 10) -> DataFrame:
    """Single-field search with hit counts, for every distinct logged query."""
    docs = moderated_documents(spark, tables_dir)
    return search.search_field(search.build_postings(docs, (field,)), docs,
                               load_table(spark, tables_dir, "search_log"), field, k)


def search_zero_hit_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged queries that find nothing, with how often and by how many users."""
    docs = moderated_documents(spark, tables_dir)
    return search.zero_hit_queries(search.build_postings(docs), load_table(spark, tables_dir, "search_log"))


def search_conversion(spark: SparkSession, tables_dir: str, window_s: int = 86_400, k: int = 10) -> DataFrame:
    """For every query, how many searches led their user to buy one of the ``k`` products shown soon after."""
    at = parse_iso_utc(F.col("timestamp"), allow_z=False)
    searches = load_table(spark, tables_dir, "search_log").select("query", F.lower("user_id").alias("user_id"), at.alias("at"))
    purchases = (load_table(spark, tables_dir, "shop_orders")
                 .select(F.lower("customer_id").alias("user_id"), at.alias("bought_at"), F.col("items.product_id").alias("product_ids"))
                 .select("user_id", "bought_at", F.explode("product_ids").alias("product_id")))
    checkpoint_root(spark)
    # Read twice below, and small next to the search that finds it.
    shown = product_search(spark, tables_dir, k).select("query", "product_id").checkpoint()
    return search.conversions(searches, shown, purchases, window_s)


SEARCH_EVENT_FIELDS = ("type", "user_id", "query", "timestamp")


def search_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every search request as a search event, framed under the newest client-search contract.

    Adds ``complete`` (all four fields present) and ``errors`` (violations of
    the contract) to each request.
    """
    registry = load_table(spark, tables_dir, "contract_registry")
    contract = contracts.newest(contracts.load_contracts(registry), "client-search-value")
    log = spread_for_cpu(load_table(spark, tables_dir, "search_log"))
    event = F.to_json(F.struct(F.lit("search").alias("type"), "user_id", "query", "timestamp"))
    staged = log.select("user_id", "query", "timestamp", event.alias("_json"),
                        F.lit(contract.schema_id).cast("int").alias("schema_id"),
                        reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in SEARCH_EVENT_FIELDS]).alias("complete"))
    staged = staged.withColumn("_rec", F.parse_json("_json"))
    return computed_once(staged.select("user_id", "query", "timestamp", "schema_id", "complete",
                                       F.lit(None).cast("binary").alias("key"),
                                       frame(F.col("schema_id"), F.col("_json")).alias("value"),
                                       contracts.contract_errors("_rec", contract).alias("errors")))


def search_event_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search requests with all fields as framed, unkeyed client-search events."""
    events = search_events(spark, tables_dir)
    return (events.where(F.col("complete") & (F.size("errors") == 0))
            .select("user_id", "query", "timestamp", "schema_id", "key", "value"))


def search_event_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search requests that cannot become events, with the reason."""
    events = search_events(spark, tables_dir)
    reason = F.when(~F.col("complete"), "missing field").when(F.size("errors") > 0, "invalid")
    return events.withColumn("reason", reason).where(F.col("reason").isNotNull())
