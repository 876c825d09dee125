from __future__ import annotations

import datetime as dt

from order_model import EDGE, EDGE_SUMMARY, frames

from orderlens.operators.changes import latest_changes
from orderlens.operators.intake import intake_load
from orderlens.operators.joins import surviving_lines
from orderlens.plans.jobs import FACT_COLUMNS
from orderlens.schemas import CUSTOMER_INTAKE, CUSTOMERS, ORDER_ITEMS, ORDER_UPDATES, ORDERS, SUMMARY_SCHEMA
from orderlens.sources.sinks import BucketedTable, VersionedTable
from orderlens.streaming.intake import read_results, run_intake_stream
from orderlens.streaming.order_lines import run_order_line_stream
from orderlens.streaming.order_status import run_order_status_stream
from orderlens.streaming.summary import run_summary_stream


def drop_file(spark, rows, schema, folder: str, name: str) -> None:
    """Add one Parquet file of ``rows`` to a folder a stream watches."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_summary_stream_matches_batch_with_repeats_and_restart(spark, tmp_path):
    t = frames(spark, EDGE)
    items = EDGE["order_items"]
    feed = str(tmp_path / "items")
    # Lines arrive out of order, split over batches, with repeats far apart.
    drop_file(spark, items[6:] + items[:1], ORDER_ITEMS.schema, feed, "b1")
    drop_file(spark, items[1:4] + items[6:8], ORDER_ITEMS.schema, feed, "b2")
    args = (spark, f"{feed}/*", t["customer_orders"], t["products"], t["customers"],
            str(tmp_path / "table"), str(tmp_path / "lines"), str(tmp_path / "cp"))
    run_summary_stream(*args, max_files_per_trigger=1)
    drop_file(spark, items[4:6] + items[:2], ORDER_ITEMS.schema, feed, "b3")
    run_summary_stream(*args, max_files_per_trigger=1)   # restart from the checkpoint
    table = BucketedTable(spark, str(tmp_path / "table"), "customer_id")
    assert sorted_rows(table.read(SUMMARY_SCHEMA)) == EDGE_SUMMARY
    run_summary_stream(*args)                             # nothing new: nothing changes
    assert sorted_rows(table.read(SUMMARY_SCHEMA)) == EDGE_SUMMARY


def test_order_status_stream_keeps_latest_change(spark, tmp_path):
    t0 = dt.datetime(2025, 7, 1)
    rows = [(o, 1, dt.date(2025, 1, 1), s, t0 + dt.timedelta(hours=h), t0 + dt.timedelta(hours=r))
            for o, s, h, r in [(1, "shipped", 1, 2), (1, "completed", 5, 6), (2, "processing", 1, 1),
                               (1, "processing", 0, 30), (2, "cancelled", 3, 40), (3, None, 2, 41)]]
    feed = str(tmp_path / "feed")
    drop_file(spark, rows[:3], ORDER_UPDATES.schema, feed, "a")
    drop_file(spark, rows[3:] + rows[:1], ORDER_UPDATES.schema, feed, "b")
    run_order_status_stream(spark, f"{feed}/*", str(tmp_path / "t"), str(tmp_path / "cp"),
                            max_files_per_trigger=1)
    got = sorted_rows(BucketedTable(spark, str(tmp_path / "t"), "order_id").read())
    expected = sorted_rows(latest_changes(spark.createDataFrame(rows, ORDER_UPDATES.schema)))
    assert got == expected
    assert {r[0]: r[3] for r in got} == {1: "completed", 2: "cancelled", 3: None}


def test_intake_stream_matches_batch_load_over_batches(spark, tmp_path):
    # Made-up sign-up rows; the same email comes back in a later batch.
    raw = [(i, "web_form", f"Name {i}", f"u{i % 7}@example.com", None,
            "2025-07-01" if i % 5 else "01/07/2025") for i in range(1, 31)]
    customers = spark.createDataFrame(
        [(100, "Old", "u3@example.com", None, dt.date(2020, 1, 1))], CUSTOMERS.schema)
    feed = str(tmp_path / "intake")
    for k in range(3):
        drop_file(spark, raw[k * 10:(k + 1) * 10], CUSTOMER_INTAKE.schema, feed, f"p{k}")
    run_intake_stream(spark, f"{feed}/*", customers, str(tmp_path / "res"), str(tmp_path / "cust"),
                      str(tmp_path / "cp"), max_files_per_trigger=1)
    got = sorted_rows(read_results(spark, str(tmp_path / "res")))
    expected = sorted_rows(intake_load(spark.createDataFrame(raw, CUSTOMER_INTAKE.schema), customers))
    assert got == expected
    loaded = VersionedTable(spark, str(tmp_path / "cust")).read()
    assert loaded.count() == 1 + sum(1 for r in got if r[6])


def test_intake_stream_rebuilds_customers_left_behind_by_a_stop(spark, tmp_path):
    # Made-up sign-up rows in two arrivals.
    raw = [(i, "web_form", f"Name {i}", f"v{i}@example.com", None, "2025-07-01") for i in range(1, 9)]
    customers = spark.createDataFrame([(50, "Old", "old@example.com", None, dt.date(2020, 1, 1))],
                                      CUSTOMERS.schema)
    feed, cust = str(tmp_path / "intake"), str(tmp_path / "cust")
    args = (spark, f"{feed}/*", customers, str(tmp_path / "res"), cust, str(tmp_path / "cp"))
    drop_file(spark, raw[:4], CUSTOMER_INTAKE.schema, feed, "p0")
    run_intake_stream(*args)
    # A stop after the results were committed but before the customers caught up.
    VersionedTable(spark, cust).write(customers, notes={"batch": -1})
    drop_file(spark, raw[4:], CUSTOMER_INTAKE.schema, feed, "p1")
    run_intake_stream(*args)
    ids = sorted(r.customer_id for r in VersionedTable(spark, cust).read().collect())
    assert ids == [50, 51, 52, 53, 54, 55, 56, 57, 58]


def test_lines_wait_for_their_order_across_batches_and_a_restart(spark, tmp_path):
    t = frames(spark, EDGE)
    orders, items = EDGE["customer_orders"], EDGE["order_items"]
    order_feed, item_feed = str(tmp_path / "orders"), str(tmp_path / "items")
    drop_file(spark, items[:8], ORDER_ITEMS.schema, item_feed, "i1")   # most lines come before any order of theirs
    drop_file(spark, orders[7:], ORDERS.schema, order_feed, "o1")      # and these orders before their lines
    args = (spark, f"{order_feed}/*", f"{item_feed}/*", t["products"], str(tmp_path / "lines"), FACT_COLUMNS, str(tmp_path / "cp"))
    run_order_line_stream(*args, max_files_per_trigger=1)
    table = VersionedTable(spark, str(tmp_path / "lines"))
    assert table.read().count() == 0
    drop_file(spark, orders[:5] + orders[8:], ORDERS.schema, order_feed, "o2")
    run_order_line_stream(*args, max_files_per_trigger=1)              # waiting lines survive the restart
    drop_file(spark, items[6:] + items[:3], ORDER_ITEMS.schema, item_feed, "i2")
    drop_file(spark, orders[:7], ORDERS.schema, order_feed, "o3")
    run_order_line_stream(*args, max_files_per_trigger=1)
    expected = surviving_lines(t["customer_orders"], t["order_items"], t["products"], order_columns=("customer_id", "order_date", "status"))
    assert sorted_rows(table.read()) == sorted_rows(expected.select(*FACT_COLUMNS))


def test_order_line_stream_holds_nothing_in_memory_between_batches(spark, edge_source, tmp_path):
    query = run_order_line_stream(spark, f"{edge_source}/customer_orders.parquet", f"{edge_source}/order_items.parquet",
                                  frames(spark, EDGE)["products"], str(tmp_path / "lines"), FACT_COLUMNS, str(tmp_path / "cp"))
    assert query.lastProgress["stateOperators"] == []


def test_summary_stream_holds_nothing_in_memory_between_batches(spark, edge_source, tmp_path):
    t = frames(spark, EDGE)
    query = run_summary_stream(spark, f"{edge_source}/order_items.parquet", t["customer_orders"], t["products"], t["customers"],
                               str(tmp_path / "table"), str(tmp_path / "sums"), str(tmp_path / "cp"))
    assert query.lastProgress["stateOperators"] == []
