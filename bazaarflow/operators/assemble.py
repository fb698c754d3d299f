"""Building nested marketplace orders from normalized order tables.

Lines join the part table for their catalog attributes, are grouped per
order into a sorted array of line structs, and are attached to every order,
so an order without lines gets an empty array. The grouping is by order key,
which also partitions the result for the join back to the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


ORDER_STATES = {"F": "Completed", "O": "Pending", "P": "Cancelled"}

_LINE = "struct<product_id:string,name:string,sku:string,brand:string,category:string,index:string,store_id:string,description:string>"


def catalog_lines(part: DataFrame) -> DataFrame:
    """Catalog attributes of each part, as order lines carry them.

    The description is the part's comment; a part table without a comment
    column gives null descriptions.
    """
    key = F.col("p_partkey").cast("string")
    comment = F.col("p_comment") if "p_comment" in part.columns else F.lit(None).cast("string")
    return part.select(
        F.col("p_partkey").alias("_pk"),
        F.struct(
            key.alias("product_id"), F.col("p_name").alias("name"),
            F.concat(F.lit("SKU-"), key).alias("sku"), F.col("p_brand").alias("brand"),
            F.col("p_type").alias("category"), F.lit("products").alias("index"),
            F.lit(None).cast("string").alias("store_id"), comment.alias("description"),
        ).alias("line"))


def assemble_orders(orders: DataFrame, lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """Nested orders: ``order_id, customer_id, state, order_date, items``."""
    parts = catalog_lines(part)
    lines = lineitem.select(F.col("l_orderkey").alias("_ok"), F.col("l_partkey").alias("_pk"))
    matched = lines.join(parts, "_pk")
    grouped = matched.groupBy("_ok").agg(F.sort_array(F.collect_list("line")).alias("items"))
    state = F.lit(None).cast("string")
    for code, name in ORDER_STATES.items():
        state = F.when(F.col("o_orderstatus") == code, name).otherwise(state)
    headers = orders.select(
        F.col("o_orderkey").alias("_ok"),
        F.col("o_orderkey").cast("string").alias("order_id"),
        F.col("o_custkey").cast("string").alias("customer_id"),
        state.alias("state"),
        F.date_format(F.col("o_orderdate"), "yyyy-MM-dd 00:00:00").alias("order_date"))
    joined = headers.join(grouped, "_ok", "left")
    return joined.select("order_id", "customer_id", "state", "order_date",
                         F.coalesce("items", F.array().cast(f"array<{_LINE}>")).alias("items"))
