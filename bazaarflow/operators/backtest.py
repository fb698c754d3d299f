"""Judging recommendations by what customers bought afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from bazaarflow.operators import orders


def bestsellers(counts: DataFrame, n: int) -> list[int]:
    """The ``n`` products with the most lines, ties to the lower id, from counts per user and product."""
    best = counts.groupBy("product_id").agg(F.sum("product_cnt").alias("lines")).orderBy(F.desc("lines"), "product_id")
    return [r.product_id for r in best.limit(n).collect()]


def backtest(earlier: DataFrame, later: DataFrame, n: int = 3) -> DataFrame:
    """How well each customer's own top products and the general bestsellers foretell later purchases.

    ``earlier`` and ``later`` are orders. Both methods are judged on the customers
    that have earlier products and later ones. One row per ``method`` (own,
    popular) and number ``k`` of products offered.
    """
    counts = orders.product_counts(earlier)
    own = orders.top_products(counts, n).select("user_id", "product_id", "rank")
    bought = orders.product_counts(later).select("user_id", "product_id", F.lit(1).alias("hit"))
    buyers = bought.groupBy("user_id").agg(F.count(F.lit(1)).alias("bought"))
    users = own.filter("rank = 1").select("user_id").join(buyers, "user_id")

    offers = own.join(users, "user_id").select(F.lit("own").alias("method"), "user_id", "bought", "product_id", "rank")
    best = bestsellers(counts, n)
    if best:
        popular = F.array(*[F.struct(F.lit(p).alias("product_id"), F.lit(i).alias("rank")) for i, p in enumerate(best, 1)])
        offers = offers.union(users.select(F.lit("popular").alias("method"), "user_id", "bought", F.inline(popular)))
    judged = (offers.join(bought, ["user_id", "product_id"], "left")
              .select("method", "user_id", "bought", "hit", F.explode(F.sequence("rank", F.lit(n))).alias("k")))
    per_user = judged.groupBy("method", "k", "user_id").agg(
        F.first("bought").alias("bought"), F.count(F.lit(1)).alias("offered"), F.count("hit").alias("hits"))
    total = per_user.groupBy("method", "k").agg(
        F.count(F.lit(1)).alias("users"), F.sum("offered").alias("offered"), F.sum("hits").alias("hits"),
        F.count_if(F.col("hits") > 0).alias("hit_users"), F.sum("bought").alias("bought"))
    return total.select("method", "k", "users", "offered", "hits", "hit_users",
                        (F.col("hits") / F.col("offered")).alias("precision"), (F.col("hits") / F.col("bought")).alias("recall"))
