"""Products that are bought in the same order.

A basket is the distinct products of an order. Every two of its products are
counted once per order, and each product with itself, which gives the number of
orders that hold it in the same aggregation. Counts are combined before the
shuffle, so popular products send few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from bazaarflow.functions.numbers import int_from_text

# Products of a basket that one task pairs with as many others.
BLOCK = 100


def baskets(orders: DataFrame) -> DataFrame:
    """The sorted distinct integer products of each order that has any: ``products``."""
    ids = F.transform("items", lambda line: int_from_text(line["product_id"]))
    return (orders.select(F.array_sort(F.array_distinct(F.array_compact(ids))).alias("products"))
            .filter(F.size("products") > 0))


def pair_counts(found: DataFrame, block: int = BLOCK) -> DataFrame:
    """Orders that hold both products: ``product_id, companion_id, orders`` with ``product_id <= companion_id``.

    Baskets over ``block`` products are cut into blocks, and every two blocks
    are paired by themselves, so a huge basket is dealt over many tasks.
    """
    small = found.filter(F.size("products") <= block).select(F.col("products").alias("one"), F.col("products").alias("other"))
    blocks = F.transform(F.sequence(F.lit(1), F.size("products"), F.lit(block)), lambda at: F.slice("products", at, F.lit(block)))
    large = (found.filter(F.size("products") > block).select(blocks.alias("blocks"))
             .select("blocks", F.posexplode("blocks").alias("at", "one"))
             .select("one", F.explode(F.slice("blocks", F.col("at") + 1, F.size("blocks"))).alias("other"))
             .repartition(int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    return (small.union(large).select("other", F.explode("one").alias("product_id"))
            .select("product_id", F.explode("other").alias("companion_id")).filter("product_id <= companion_id")
            .groupBy("product_id", "companion_id").agg(F.count(F.lit(1)).alias("orders")))


def companions(orders: DataFrame) -> DataFrame:
    """``product_id, companion_id, orders, share`` for every two products bought together, in both directions.

    ``share`` is the part of the product's orders that hold the companion too.
    """
    counts = pair_counts(baskets(orders))
    alone = counts.filter("product_id = companion_id").select("product_id", F.col("orders").alias("_all"))
    pairs = counts.filter("product_id < companion_id").select("orders", F.explode(F.array(
        F.struct("product_id", "companion_id"),
        F.struct(F.col("companion_id").alias("product_id"), F.col("product_id").alias("companion_id")))).alias("p"))
    return (pairs.select("p.*", "orders").join(alone, "product_id")
            .select("product_id", "companion_id", "orders", (F.col("orders") / F.col("_all")).alias("share")))


def top_companions(pairs: DataFrame, k: int = 3) -> DataFrame:
    """Each product's ``k`` most frequent companions, ties to the lower id."""
    order = Window.partitionBy("product_id").orderBy(F.desc("orders"), "companion_id")
    return (pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("product_id", "rank", "companion_id", "orders", "share"))
