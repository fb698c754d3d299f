"""Order archive jobs: deduplication, history, analytics and recommendations."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from bazaarflow.functions.times import parse_iso_utc
from bazaarflow.operators import assemble, baskets, orders
from bazaarflow.operators.asof import in_force
from bazaarflow.operators.backtest import backtest
from bazaarflow.sources.tables import load_table


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "shop_orders")


def archive_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order id, with how many copies the archive holds."""
    return orders.dedup_archive(_orders(spark, tables_dir))


def customer_order_history(spark: SparkSession, tables_dir: str, customer: str = "c00000000") -> DataFrame:
    """One customer's archived orders, newest first."""
    return orders.customer_history(_orders(spark, tables_dir), customer)


def order_lines_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analytics table: one typed row per purchased line."""
    return orders.flatten_lines(_orders(spark, tables_dir))


def customer_ranking_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All customers ranked by lines bought, each with its bare JSON message."""
    ranked = orders.rank_customers(orders.items_purchased(_orders(spark, tables_dir)))
    value = F.encode(F.to_json(F.struct("customer_id", "items_purchased")), "UTF-8")
    return ranked.select("position", "customer_id", "items_purchased", value.alias("value"))


def top_customers(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` customers with the most purchased lines."""
    return orders.top_customers(orders.items_purchased(_orders(spark, tables_dir)), k)


def completed_items_purchased(spark: SparkSession, tables_dir: str,
                              states: Iterable[str] = ("Completed",)) -> DataFrame:
    """Lines per customer over orders in the chosen states."""
    return orders.items_purchased(_orders(spark, tables_dir), states)


def basket_weighted_counts(spark: SparkSession, tables_dir: str, by: str = "customer") -> DataFrame:
    """Counts in which each line of an n-item order counts n times."""
    return orders.basket_weighted_counts(_orders(spark, tables_dir), by)


def product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per customer and product, the recommender's input."""
    return orders.product_counts(_orders(spark, tables_dir))


def assemble_orders_from_shared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested marketplace orders built from the order, line-item and part tables."""
    return assemble.assemble_orders(load_table(spark, tables_dir, "orders"),
                                    load_table(spark, tables_dir, "lineitem"),
                                    load_table(spark, tables_dir, "part"))


def top_three(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.top_products(orders.product_counts(_orders(spark, tables_dir)), 3)


def recommendation_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's three most-bought products, each with its bare JSON message."""
    top = top_three(spark, tables_dir)
    value = F.encode(F.to_json(F.struct("user_id", "product_id")), "UTF-8")
    return top.select("user_id", "product_id", "product_cnt", "rank", value.alias("value"))


def recommendation_lists(spark: SparkSession, tables_dir: str, ties: str = "desc") -> DataFrame:
    """Each customer's top three product ids as one array."""
    return orders.recommendation_lists(top_three(spark, tables_dir), ties)


def recommendation_lookup(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Stored recommendations for each searching user, matched ignoring case."""
    stored = top_three(spark, tables_dir).withColumn("request", F.lower("user_id"))
    asked = (load_table(spark, tables_dir, "search_log").where(F.col("user_id").isNotNull())
             .select(F.lower("user_id").alias("request")).distinct())
    matched = stored.join(asked, "request")
    w = Window.partitionBy("request").orderBy("rank", F.desc("product_cnt"), "product_id", "user_id")
    return (matched.withColumn("position", F.row_number().over(w).cast("int"))
            .where(F.col("position") <= k)
            .select("request", "position", "user_id", "product_id"))


def store_sales_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, lines and revenue per day, store, order state and currency, by the price in force at order time."""
    archive = _orders(spark, tables_dir).select("order_id", "timestamp", "state", F.transform(
        "items", lambda line: F.struct(line["product_id"].alias("product_id"), line["store_id"].alias("store_id"))).alias("items"))
    lines = orders.dedup_archive(archive).select(
        "order_id", "state", parse_iso_utc(F.col("timestamp"), allow_z=False).alias("order_ts"), F.inline("items"))
    # Of several catalog rows of one time, the last source file counts.
    price = F.struct("source_file", F.col("price.amount").alias("amount"), F.col("price.currency").alias("currency"))
    prices = (load_table(spark, tables_dir, "catalog")
              .groupBy("product_id", parse_iso_utc(F.col("updated_at")).alias("since")).agg(F.max(price).alias("price")))
    priced = in_force(lines, prices, "product_id", "order_ts", "since", "price")
    whole = F.col("price.amount").isNotNull() & F.col("price.currency").isNotNull()
    return (priced.select("order_id", "state", "store_id", F.to_date("order_ts").alias("day"),
                          F.when(whole, F.col("price.currency")).alias("currency"), F.when(whole, F.col("price.amount")).alias("amount"))
            .groupBy("day", "store_id", "state", "currency")
            .agg(F.countDistinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("revenue")))


def bought_together(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` products most often bought in the same order as each product."""
    archive = _orders(spark, tables_dir).select("order_id", "timestamp", "state", F.transform(
        "items", lambda line: F.struct(line["product_id"].alias("product_id"))).alias("items"))
    return baskets.top_companions(baskets.companions(orders.dedup_archive(archive)), k)


def recommendation_backtest(spark: SparkSession, tables_dir: str, cut: dt.datetime = dt.datetime(2026, 3, 22)) -> DataFrame:
    """Whether orders from ``cut`` (UTC) on hold what earlier ones recommend, next to offering everyone the bestsellers."""
    placed = parse_iso_utc(F.col("timestamp"), allow_z=False)
    at = F.to_timestamp(F.lit(f"{cut.isoformat()}+00:00"))
    archive = _orders(spark, tables_dir)
    return backtest(archive.where(placed < at), archive.where(placed >= at))
