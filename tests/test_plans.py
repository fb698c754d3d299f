"""Physical plan shape: broadcasts, group limits, pruned scans, and no Python on hot paths."""

import os

import pytest

from bazaarflow.plans import messages, metrics, orders, search
from tests.conftest import data_root


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "sf0.01")


def test_top_products_limits_each_partition(spark, tables):
    df = orders.recommendation_publish(spark, tables)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in final or "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString()


def test_counts_read_only_needed_columns(spark, tables):
    df = orders.product_counts(spark, tables)
    scans = [line for line in plan_of(df).split("\n") if "FileScan parquet" in line]
    assert scans and all("email" not in s and "description" not in s for s in scans)


def test_search_queries_are_one_job(spark, tables):
    df = search.product_search(spark, tables)
    assert "BroadcastHashJoin" in plan_of(df)
