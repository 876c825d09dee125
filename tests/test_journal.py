from __future__ import annotations

import datetime as dt

from order_model import d, write_tables
from orderlens.plans import queries as q
from orderlens.schemas import ORDER_UPDATES


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 7, day, hour, tzinfo=dt.timezone.utc)


def change(order: int, customer: int | None, status: str | None, changed: int, received: int) -> tuple:
    return (order, customer, d("2025-07-01"), status, at(changed), at(received, 12))


# Made-up changes: order 100 is worth 40.00 and moves from customer 1 to 2, is cancelled, and is cancelled no more by a late row that is
# older than the cancellation (no effect). Order 900 is new and has no lines. Order 102 was cancelled and comes back.
CHANGES = [
    change(100, 2, "shipped", 1, 1), change(100, 2, "cancelled", 3, 3), change(100, 2, "completed", 2, 5),
    change(102, 1, "completed", 2, 6), change(900, 5, "completed", 1, 1), change(107, None, "completed", 4, 4),
]
JOURNAL = [
    (100, 1, at(1, 12), "-40.00"), (100, 2, at(1, 12), "40.00"), (100, 2, at(3, 12), "-40.00"), (102, 1, at(6, 12), "225.00"),
    (107, 5, at(4, 12), "-20.00"), (107, None, at(4, 12), "20.00"),
]


def deliver(spark, folder: str, changes: list[tuple]) -> None:
    spark.createDataFrame(changes, ORDER_UPDATES.schema).write.mode("overwrite").parquet(f"{folder}/order_updates.parquet")


def test_restatements_of_a_late_change(spark, edge_source):
    deliver(spark, edge_source, [change(100, 1, "cancelled", 1, 3), change(101, 1, "shipped", 2, 2)])
    got = [(r.closing_day.day, r.known_on.day, str(r.revenue)) for r in q.revenue_restatements(spark, edge_source).collect()]
    assert sorted(got) == [(1, 1, "66.01"), (1, 3, "26.01"), (2, 2, "66.01"), (2, 3, "26.01")]


def test_without_changes_there_is_only_the_opening(spark, tmp_path, out_dir):
    empty = write_tables(spark, {n: [] for n in ("customers", "products", "customer_orders", "order_items")}, str(tmp_path / "none"))
    deliver(spark, empty, [])
    assert q.revenue_journal(spark, empty).count() == 0
    assert q.revenue_restatements(spark, empty).count() == 0
    assert q.time_to_next_order(spark, empty).count() == q.unusual_revenue_days(spark, empty).count() == 0
