from __future__ import annotations

import datetime as dt
import random

from order_model import EDGE, frames

from orderlens.operators.aggregates import customer_summary
from orderlens.operators.changes import apply_changes, late_changes, latest_changes
from orderlens.operators.joins import surviving_lines
from orderlens.plans import queries as q
from orderlens.schemas import ORDER_UPDATES, ORDERS

T0 = dt.datetime(2025, 7, 1)


def ts(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def test_latest_change_wins_whatever_the_arrival_order(spark):
    feed = [
        (1, 10, dt.date(2025, 1, 1), "shipped", ts(10), ts(11)),
        (1, 10, dt.date(2025, 1, 1), "completed", ts(20), ts(21)),
        (1, 10, dt.date(2025, 1, 1), "processing", ts(5), ts(30)),    # late and older
        (2, 20, dt.date(2025, 1, 2), "shipped", ts(7), ts(8)),
        (2, 20, dt.date(2025, 1, 2), "cancelled", ts(7), ts(9)),      # same change time
        (3, 30, dt.date(2025, 1, 3), None, ts(1), ts(2)),              # new order, null status
    ]
    orders = [(1, 10, dt.date(2025, 1, 1), "processing"), (4, 40, None, "Shipped")]
    upd = spark.createDataFrame(feed, ORDER_UPDATES.schema)
    merged = apply_changes(spark.createDataFrame(orders, ORDERS.schema), upd)
    got = {r.order_id: r.status for r in merged.collect()}
    assert got == {1: "completed", 2: "cancelled", 3: None, 4: "Shipped"}
    again = apply_changes(merged, upd)
    assert {r.order_id: r.status for r in again.collect()} == got
    reversed_feed = spark.createDataFrame(list(reversed(feed + feed)), ORDER_UPDATES.schema)
    assert {r.order_id: r.status for r in latest_changes(reversed_feed).collect()} == \
        {1: "completed", 2: "cancelled", 3: None}


def brute_force_late(rows, lateness_s):
    rows = set(rows)
    out = set()
    for r in rows:
        delay = (r[5] - r[4]).total_seconds()
        if delay > lateness_s:
            superseded = any(o[0] == r[0] and o[4] > r[4] and o[5] < r[5] for o in rows)
            out.add((r[0], r[3], r[4], r[5], int(delay // 1), superseded))
    return out


def test_late_changes_match_brute_force_across_buckets(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        order = rng.choice([1, 1, 1, 2, 3, 4])  # order 1 is hot
        changed = ts(rng.uniform(0, 60 * 24 * 6))
        received = changed + dt.timedelta(seconds=rng.choice([5, 90, 3600, 90_000, 400_000]))
        rows.append((order, 7, dt.date(2025, 1, 1), rng.choice(["shipped", "completed"]), changed, received))
    rows += rows[:20]  # exact repeats count once
    df = spark.createDataFrame(rows, ORDER_UPDATES.schema)
    for bucket in (3600, 86_400):
        got = {tuple(r) for r in late_changes(df, 86_400, bucket_seconds=bucket).collect()}
        assert got == brute_force_late(rows, 86_400)


def test_lateness_boundary_and_rounding(spark):
    day = dt.timedelta(days=1)
    rows = [
        (1, 1, dt.date(2025, 1, 1), "shipped", ts(0), ts(0) + day),                               # exactly L
        (2, 1, dt.date(2025, 1, 1), "shipped", ts(0), ts(0) + day + dt.timedelta(microseconds=1)),
        (3, 1, dt.date(2025, 1, 1), "shipped", ts(0), ts(0) + day + dt.timedelta(seconds=2.9)),
    ]
    got = {r.order_id: r.delay_seconds for r in late_changes(spark.createDataFrame(rows, ORDER_UPDATES.schema)).collect()}
    assert got == {2: 86_400, 3: 86_402}


def test_every_delivery_of_the_feed_counts(spark, out_dir, edge_source):
    day = dt.date(2025, 1, 1)
    deliveries = [
        [(103, 2, day, "completed", ts(10), ts(11)), (100, 1, day, "shipped", ts(50), ts(51))],
        [(103, 5, day, "completed", ts(20), ts(60)), (107, 5, day, "cancelled", ts(21), ts(61))],
        # Arrives last, but is older than what has been applied.
        [(100, 3, day, "cancelled", ts(5), ts(99)), (102, 1, day, "completed", ts(30), ts(98))],
    ]
    tables = frames(spark, EDGE)
    seen = []
    for feed in deliveries:
        seen += feed
        spark.createDataFrame(feed, ORDER_UPDATES.schema).write.mode("overwrite").parquet(
            f"{edge_source}/order_updates.parquet")
        orders = apply_changes(tables["customer_orders"], spark.createDataFrame(seen, ORDER_UPDATES.schema))
        rebuilt = customer_summary(surviving_lines(orders, tables["order_items"], tables["products"]), tables["customers"])
        for _ in range(2):
            merged = q.order_status_merge(spark, edge_source)
            assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, orders.select(*merged.columns).collect()))
            assert sorted(map(tuple, q.incremental_customer_summary(spark, edge_source).collect())) == \
                sorted(map(tuple, rebuilt.collect()))


def test_merge_adds_orders_that_the_source_gained_later(spark, edge_source, out_dir):

    day = dt.date(2025, 1, 1)
    feed = [(100, 1, day, "shipped", ts(1), ts(2))]
    spark.createDataFrame(feed, ORDER_UPDATES.schema).write.mode("overwrite").parquet(f"{edge_source}/order_updates.parquet")
    before = q.order_status_merge(spark, edge_source).count()
    more = [*EDGE["customer_orders"], (500, 2, day, "completed")]
    frames(spark, {"customer_orders": more})["customer_orders"].write.mode("overwrite").parquet(f"{edge_source}/customer_orders.parquet")
    after = {r.order_id: r.status for r in q.order_status_merge(spark, edge_source).collect()}
    assert len(after) == before + 1 and after[500] == "completed" and after[100] == "shipped"
