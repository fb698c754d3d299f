"""Purchase analytics over archived orders.

An order row carries ``customer_id`` and an ``items`` array of line
structs. Every archived row counts, repeated deliveries included, and all
states count unless a caller narrows them; orders with null or empty
``items`` add nothing. Counting per customer sums array sizes instead of
exploding, and every grouping is combined map-side before its shuffle, so a
customer that places a large share of all orders costs one partial row per
partition.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window, functions as F

from bazaarflow.functions.numbers import int_from_text
from bazaarflow.functions.times import parse_iso_utc
from bazaarflow.operators.ranking import top_k, with_position

LINE_FIELDS = ("product_id", "name", "sku", "brand", "category", "index", "store_id", "description")


def _with_lines(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("items").isNotNull() & (F.size("items") > 0))


def _in_states(orders: DataFrame, states: Iterable[str] | None) -> DataFrame:
    if states is None:
        return orders
    return orders.where(F.col("state").isin(*list(states)))


def items_purchased(orders: DataFrame, states: Iterable[str] | None = None) -> DataFrame:
    """Purchased lines per customer: ``customer_id, items_purchased``."""
    rows = _with_lines(_in_states(orders, states))
    return rows.groupBy("customer_id").agg(F.sum(F.size("items")).cast("bigint").alias("items_purchased"))


def explode_lines(orders: DataFrame) -> DataFrame:
    """One row per element of ``items``; orders without lines vanish."""
    return orders.select("*", F.explode("items").alias("line")).drop("items")


def flatten_lines(orders: DataFrame) -> DataFrame:
    """The analytics table: one typed row per purchased line.

    ``user_id`` is the order's customer; the line fields are lifted to the
    top level, ``product_id_text`` keeps the id as written and
    ``product_id`` is its 32-bit integer value when it is one.
    """
    lines = explode_lines(orders.select("order_id", "customer_id", "state", "order_date", "timestamp", "items"))
    fields = [F.col(f"line.{f}").alias("product_id_text" if f == "product_id" else f) for f in LINE_FIELDS]
    flat = lines.select(
        "order_id", F.col("customer_id").alias("user_id"), "state", "order_date",
        parse_iso_utc(F.col("timestamp"), allow_z=False).alias("order_ts"), *fields)
    return flat.select("order_id", "user_id", "state", "order_date", "order_ts", "product_id_text",
                       int_from_text(F.col("product_id_text")).alias("product_id"),
                       *[f for f in LINE_FIELDS if f != "product_id"])


def product_counts(orders: DataFrame, states: Iterable[str] | None = None) -> DataFrame:
    """Lines per customer and integer product id: ``user_id, product_id, product_cnt``."""
    lines = _in_states(orders, states).select(
        F.col("customer_id").alias("user_id"), F.explode("items.product_id").alias("pid_text"))
    typed = lines.select("user_id", int_from_text(F.col("pid_text")).alias("product_id"))
    return (typed.where(F.col("product_id").isNotNull())
            .groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("product_cnt")))


def basket_weighted_counts(orders: DataFrame, by: str = "customer") -> DataFrame:
    """Counts in which each line is weighted by its basket size.

    Exploding ``items`` twice over the same order pairs every line with every
    line, so each line of an n-item order counts n times and an order adds n
    squared to its customer; analytics built that way report these numbers.
    ``by='customer'``
    gives one row per customer with a null ``product_id_text``;
    ``by='product'`` one row per customer and product id text.
    """
    rows = _with_lines(orders)
    if by == "customer":
        n = F.size("items").cast("bigint")
        return (rows.groupBy("customer_id").agg(F.sum(n * n).alias("weighted_cnt"))
                .select("customer_id", F.lit(None).cast("string").alias("product_id_text"), "weighted_cnt"))
    if by == "product":
        lines = rows.select("customer_id", F.size("items").cast("bigint").alias("n"),
                            F.explode("items.product_id").alias("product_id_text"))
        return (lines.where(F.col("product_id_text").isNotNull())
                .groupBy("customer_id", "product_id_text").agg(F.sum("n").alias("weighted_cnt")))
    raise ValueError("by must be 'customer' or 'product'")


def rank_customers(counts: DataFrame) -> DataFrame:
    """Every customer with its position by lines bought, most first, ties by id."""
    ranked = with_position(counts, [F.desc("items_purchased"), F.asc("customer_id")])
    return ranked.withColumn("position", F.col("position").cast("int"))


def top_customers(counts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` customers with the most purchased lines."""
    ranked = top_k(counts, [F.desc("items_purchased"), F.asc("customer_id")], k)
    return ranked.select("position", "customer_id", "items_purchased")


def top_products(counts: DataFrame, n: int = 3) -> DataFrame:
    """Each user's ``n`` most-bought products, ties to the lower id.

    The rank filter lets Spark plan a per-partition group limit before the
    shuffle, so a user with many products sends at most ``n`` rows per
    partition.
    """
    w = Window.partitionBy("user_id").orderBy(F.desc("product_cnt"), F.asc("product_id"))
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n).withColumn("rank", F.col("rank").cast("int")))


def recommendation_lists(top: DataFrame, ties: str = "desc") -> DataFrame:
    """Each user's kept products as one array of ids.

    ``ties='desc'`` orders by count then id, both descending (so among equal
    counts the higher id comes first, although the lower one won the rank);
    ``ties='asc'`` follows the rank.
    """
    if ties == "desc":
        key = F.struct(F.col("product_cnt"), F.col("product_id"))
        desc_order = True
    elif ties == "asc":
        key = F.struct(F.col("rank"), F.col("product_id"))
        desc_order = False
    else:
        raise ValueError("ties must be 'desc' or 'asc'")
    entries = F.sort_array(F.collect_list(F.struct(key.alias("k"), F.col("product_id").alias("p"))), asc=not desc_order)
    return top.groupBy("user_id").agg(F.transform(entries, lambda e: e["p"]).alias("product_ids"))


def recommendation_rows(top: DataFrame) -> DataFrame:
    """Recommendations sorted by user, then count descending, as published."""
    return top.orderBy("user_id", F.desc("product_cnt"), "product_id").select("user_id", "product_id")


def dedup_archive(orders: DataFrame) -> DataFrame:
    """One row per order id from an archive with repeated deliveries.

    Equal copies collapse to one; differing copies keep the greatest
    ``timestamp`` text, then the greatest ``state``. ``copies`` counts the
    archived rows of the order.
    """
    rest = [c for c in orders.columns if c not in ("order_id", "timestamp", "state")]
    best = F.max(F.struct("timestamp", "state", *rest))
    kept = orders.groupBy("order_id").agg(best.alias("k"), F.count(F.lit(1)).alias("copies"))
    return kept.select("order_id", *[F.col(f"k.{c}").alias(c) for c in orders.columns if c != "order_id"], "copies")


def customer_history(orders: DataFrame, customer: str) -> DataFrame:
    """One customer's orders, newest first, numbered from 1."""
    mine = orders.where(F.col("customer_id") == F.lit(customer))
    rows = mine.select(
        "order_id", "state",
        parse_iso_utc(F.col("timestamp"), allow_z=False).alias("order_ts"),
        F.coalesce(F.when(F.col("items").isNotNull(), F.size("items")), F.lit(0)).cast("int").alias("n_lines"),
        "email")
    ranked = with_position(rows, [F.desc_nulls_last("order_ts"), F.asc("order_id")])
    return ranked.select(F.col("position").cast("int"), "order_id", "state", "order_ts", "n_lines", "email")
