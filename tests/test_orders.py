"""Purchase analytics on small baskets built here, including odd rows."""

import pytest
from pyspark.sql import functions as F

from bazaarflow.operators import assemble, orders

LINE = ("struct<product_id:string,name:string,sku:string,brand:string,category:string,"
        "index:string,store_id:string,description:string>")


@pytest.fixture()
def baskets(spark):
    def items(*ids):
        return [(i, None, None, None, None, None, None, None) for i in ids]
    rows = [
        ("1", "u1", items("10", "10", "20"), "Completed"),
        ("2", "u1", items("30"), "Cancelled"),
        ("3", "u1", items("30"), "Pending"),
        ("4", "u1", items("40"), "Completed"),
        ("5", "u2", [], "Completed"),
        ("6", "u2", None, "Completed"),
        ("7", "u3", items("X9"), "Completed"),
    ]
    return spark.createDataFrame(rows, f"order_id string, customer_id string, items array<{LINE}>, state string") \
        .withColumn("timestamp", F.lit("2026-03-01T00:00:00.000001")).withColumn("order_date", F.lit("2025-01-01 00:00:00"))


def test_line_counts(baskets):
    got = {r.customer_id: r.items_purchased for r in orders.items_purchased(baskets).collect()}
    assert got == {"u1": 6, "u3": 1}


def test_state_filter(baskets):
    got = {r.customer_id: r.items_purchased for r in orders.items_purchased(baskets, {"Completed"}).collect()}
    assert got == {"u1": 4, "u3": 1}


def test_basket_weighted(baskets):
    got = {r.customer_id: r.weighted_cnt for r in orders.basket_weighted_counts(baskets, "customer").collect()}
    assert got == {"u1": 12, "u3": 1}
    per = {(r.customer_id, r.product_id_text): r.weighted_cnt
           for r in orders.basket_weighted_counts(baskets, "product").collect()}
    assert per[("u1", "10")] == 6 and per[("u1", "20")] == 3 and per[("u1", "30")] == 2


def test_top_three_and_lists(baskets):
    top = orders.top_products(orders.product_counts(baskets), 3)
    ranked = [(r.product_id, r.product_cnt) for r in top.where("user_id = 'u1'").orderBy("rank").collect()]
    assert ranked == [(10, 2), (30, 2), (20, 1)]
    assert top.where("user_id = 'u3'").count() == 0
    desc = {r.user_id: r.product_ids for r in orders.recommendation_lists(top, "desc").collect()}
    asc = {r.user_id: r.product_ids for r in orders.recommendation_lists(top, "asc").collect()}
    assert desc == {"u1": [30, 10, 20]} and asc == {"u1": [10, 30, 20]}


def test_positions_are_global_and_dense(spark):
    counts = spark.range(0, 5000, numPartitions=7).select(
        F.format_string("c%05d", "id").alias("customer_id"), (F.col("id") % 37).alias("items_purchased"))
    ranked = orders.rank_customers(counts).collect()
    assert sorted(r.position for r in ranked) == list(range(1, 5001))
    by_pos = sorted(ranked, key=lambda r: r.position)
    keys = [(-r.items_purchased, r.customer_id) for r in by_pos]
    assert keys == sorted(keys)


def test_dedup_keeps_latest_copy(spark):
    rows = [("1", "a", "2026-03-01T00:00:01", "Pending"), ("1", "a", "2026-03-01T00:00:02", "Completed"),
            ("1", "a", "2026-03-01T00:00:02", "Cancelled"), ("2", "b", "2026-03-01T00:00:00", "Pending"),
            ("2", "b", "2026-03-01T00:00:00", "Pending")]
    df = spark.createDataFrame(rows, "order_id string, customer_id string, timestamp string, state string")
    got = {r.order_id: (r.timestamp, r.state, r.copies) for r in orders.dedup_archive(df).collect()}
    assert got == {"1": ("2026-03-01T00:00:02", "Completed", 3), "2": ("2026-03-01T00:00:00", "Pending", 2)}


def test_integer_ids_never_fail(spark):
    from bazaarflow.functions.numbers import int_from_text
    df = spark.createDataFrame([("42",), ("+7",), ("-3",), (" 5",), ("2147483648",), ("X9",), (None,), ("007",)], "t string")
    got = [r.v for r in df.select(int_from_text(F.col("t")).alias("v")).collect()]
    assert got == [42, 7, -3, None, None, None, None, 7]


def test_assembled_orders_sort_lines_and_keep_empty(spark):
    o = spark.createDataFrame([(1, 9, "F", "1996-01-02"), (2, 8, "X", "1996-01-03")],
                              "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_orderdate string") \
        .withColumn("o_orderdate", F.to_date("o_orderdate"))
    li = spark.createDataFrame([(1, 20), (1, 10), (1, 20), (1, 99)], "l_orderkey bigint, l_partkey bigint")
    p = spark.createDataFrame([(10, "b", "B1", "T"), (20, "a", "B2", "T")], "p_partkey bigint, p_name string, p_brand string, p_type string")
    got = {r.order_id: r for r in assemble.assemble_orders(o, li, p).collect()}
    assert [i.product_id for i in got["1"].items] == ["10", "20", "20"]
    assert got["1"].state == "Completed" and got["1"].order_date == "1996-01-02 00:00:00"
    assert got["2"].items == [] and got["2"].state is None
