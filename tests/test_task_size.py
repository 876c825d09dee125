"""The memory of one task stays the same however large the tables are."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from order_model import EDGE, frames
from pyspark.sql import functions as F

from orderlens.operators import joins
from orderlens.plans import queries as q
from orderlens.schemas import ALL_TABLES

QUERIES = [
    "category_monthly_revenue",
    "check_revenue_positive",
    "csv_sink",
    "customer_analytics_etl",
    "customer_summary",
    "etl_pipeline",
    "incremental_customer_summary",
    "table_sink",
    "two_sink_consistent_load",
    "validation_report",
    "revenue_reconciliation",
    "summary_projection",
    "category_revenue",
    "top_category",
    "avg_order_value",
    "customer_rfm_scores",
    "stale_customers",
    "order_value_quantiles",
    "repeat_purchase_forecast",
    "check_orders_positive",
]
LARGE_CATALOGUE = [
    "category_revenue",
    "check_revenue_positive",
    "csv_sink",
    "customer_analytics_etl",
    "customer_summary",
    "etl_pipeline",
    "incremental_customer_summary",
    "table_sink",
    "two_sink_consistent_load",
    "validation_report",
    "revenue_reconciliation",
    "summary_projection",
    "top_category",
    "avg_order_value",
    "customer_rfm_scores",
    "stale_customers",
    "order_value_quantiles",
    "repeat_purchase_forecast",
    "check_orders_positive",
]


@pytest.fixture()
def dealt(monkeypatch):
    """The numbers of tasks asked for while one is meant to hold 500 bytes."""
    seen, deal = [], joins._dealt
    monkeypatch.setattr(joins, "TASK_BYTES", 500)
    monkeypatch.setattr(joins, "_dealt", lambda df, key, tasks: seen.append(tasks) or deal(df, key, tasks))
    return seen


def test_lines_and_orders_are_dealt_once_by_the_size_of_the_lines(spark, edge_source, monkeypatch):
    t = {n: spark.read.parquet(f"{edge_source}/{n}.parquet") for n in EDGE}
    for size in (500, 250):
        monkeypatch.setattr(joins, "TASK_BYTES", size)
        tasks = joins._tasks_for(t["order_items"])
        lines = joins.surviving_lines(t["customer_orders"], t["order_items"], t["products"].hint("broadcast"))
        assert tasks > 2000 // size and lines.rdd.getNumPartitions() == tasks
        assert lines.count() == 7


def test_lines_of_unknown_size_are_dealt_as_the_session_says(spark, monkeypatch):
    monkeypatch.setattr(joins, "KNOWN_BYTES", 0)
    t = frames(spark, EDGE)
    assert joins._tasks_for(t["order_items"]) is None
    assert joins.surviving_lines(t["customer_orders"], t["order_items"], t["products"]).count() == 7


def test_lines_of_a_best_seller_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "_tasks_for", lambda items: 16)
    monkeypatch.setattr(joins, "SLICE_LINES", 20, raising=False)
    day = dt.date(2024, 1, 1)
    t = frames(spark, {"customer_orders": [(i, i, day, "completed") for i in range(400)],
                       "order_items": [(i, i, 8 if i % 40 == 0 else 7, 2) for i in range(400)],
                       "products": [(7, "Pan", "Home", Decimal("1.50")), (8, "Lamp", None, None)]})
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = joins.surviving_lines(t["customer_orders"], t["order_items"], t["products"])
        rows = lines.select("item_id", "category", "line_total", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(r.item_id for r in rows) == list(range(400))
    assert all((r.category, r.line_total) == ((None, None) if r.item_id % 40 == 0 else ("Home", 3)) for r in rows)
    assert max(Counter(r.task for r in rows).values()) < 200


@pytest.mark.parametrize("name", QUERIES)
def test_tasks_of_a_query_follow_the_size_of_the_lines(spark, edge_source, out_dir, dealt, name):
    spark.createDataFrame([], ALL_TABLES["order_updates"].schema).write.parquet(f"{edge_source}/order_updates.parquet")
    getattr(q, name)(spark, edge_source)
    assert dealt and min(dealt) > 4


@pytest.mark.parametrize("name", LARGE_CATALOGUE)
def test_a_query_spreads_best_sellers_of_a_large_catalogue(spark, edge_source, out_dir, monkeypatch, name):
    spark.createDataFrame([], ALL_TABLES["order_updates"].schema).write.parquet(f"{edge_source}/order_updates.parquet")
    keys, deal = [], joins._dealt
    monkeypatch.setattr(joins, "CATALOGUE_BYTES", 0, raising=False)
    monkeypatch.setattr(joins, "_dealt", lambda df, key, tasks: keys.append(key) or deal(df, key, tasks))
    getattr(q, name)(spark, edge_source)
    assert keys.count(["product_id", "slice"]) >= 2


def test_reconciled_revenue_is_the_same_with_a_large_catalogue(spark, edge_source, monkeypatch):
    expected, keys, deal = q.revenue_reconciliation(spark, edge_source).first(), [], joins._dealt
    monkeypatch.setattr(joins, "CATALOGUE_BYTES", 0, raising=False)
    monkeypatch.setattr(joins, "SLICE_LINES", 1, raising=False)
    monkeypatch.setattr(joins, "_dealt", lambda df, key, tasks: keys.append(key) or deal(df, key, tasks))
    assert q.revenue_reconciliation(spark, edge_source).first() == expected
    assert keys.count(["product_id", "slice"]) == 4  # of the summary and of all lines
