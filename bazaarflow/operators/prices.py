"""Price histories from observed prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

PRICE = ["amount", "currency"]


def _changes(prices: DataFrame, *group: str) -> DataFrame:
    """Prices that differ from the one before them within ``group``, and the first."""
    before = F.lag(F.struct(*PRICE)).over(Window.partitionBy(*group).orderBy("valid_from"))
    return prices.withColumn("_before", before).filter("_before IS NULL OR _before != struct(amount, currency)")


def price_history(observed: DataFrame) -> DataFrame:
    """Stretches of time with the same price: ``product_id, valid_from, valid_to, amount, currency, change``.

    ``observed`` has ``product_id, valid_from, amount, currency`` and ``version``;
    of several prices of one product and time, that of the greatest version
    counts. Order of arrival plays no part. Repeated prices are first dropped
    day by day, so a product that is announced very often is spread over its days
    and only its changes are sorted together.
    """
    best = observed.groupBy("product_id", "valid_from").agg(F.max_by(F.struct(*PRICE), "version").alias("p"))
    daily = _changes(best.select("product_id", "valid_from", "p.*", F.to_date("valid_from").alias("day")), "product_id", "day")
    own = Window.partitionBy("product_id").orderBy("valid_from")
    change = F.when(F.col("_before.currency") == F.col("currency"), F.col("amount") - F.col("_before.amount"))
    return _changes(daily.drop("day", "_before"), "product_id").select(
        "product_id", "valid_from", F.lead("valid_from").over(own).alias("valid_to"), *PRICE, change.alias("change"))
