from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest
from order_model import data_dir

from orderlens.operators import trends
from orderlens.operators.catalogue import conform_catalogue
from orderlens.operators.trends import purchase_sequences, time_to_next_order, unusual_revenue_days
from orderlens.plans import jobs
from orderlens.plans import queries as q
from orderlens.schemas import PRICE_LIST


def lines(spark, rows):
    """Order lines from (customer, day of January 2024 or later, category, revenue)."""
    start = dt.date(2024, 1, 1)
    return spark.createDataFrame([(c, None if d is None else start + dt.timedelta(d), k, v) for c, d, k, v in rows],
                                 "customer_id long, order_date date, category string, line_total int").selectExpr(
        "customer_id", "order_date", "category", "cast(line_total as decimal(21,2)) line_total")


def test_waits_count_open_cases(spark):
    got = time_to_next_order(lines(spark, [(1, 0, "a", 1), (1, 5, "a", 1), (1, 5, "b", 1), (2, 0, "a", 1), (2, 10, "a", 1), (3, 7, "a", 1),
                                           (None, 50, "a", 1), (4, None, "a", 1)]))
    # Ended waits: 5 and 10 days. Open ones: 5 (customer 1), 0 (customer 2), 3 (customer 3).
    assert [(r.days, r.waiting, r.ordered, round(r.not_yet, 6)) for r in got.orderBy("days").collect()] == [
        (5, 3, 1, 0.666667), (10, 1, 1, 0.0)]


def test_a_planted_jump_is_unusual_and_weekends_are_not(spark):
    weekday = [100, 101, 99, 100, 102, 300, 310]
    rows = [(1, d, "a", weekday[d % 7] + d // 7 % 3) for d in range(140) if d != 120] + [(1, 110, "a", 900)]
    got = {(r.day - dt.date(2024, 1, 1)).days: r.unusual for r in unusual_revenue_days(lines(spark, rows)).collect()}
    assert sorted(d for d, unusual in got.items() if unusual) == [110, 120] and len(got) == 140
    assert [got[d] for d in range(91)] == [None] * 91


def test_sequences_need_later_days(spark):
    rows = [(c, d, k, 1) for c in (1, 2) for d, k in ((0, "a"), (0, "b"), (1, "b"), (3, "a"))] + [(3, 0, "b", 1)]
    got = {tuple(r.sequence): r.customers for r in purchase_sequences(lines(spark, rows), 0.5).collect()}
    assert got == {("a", "b"): 2, ("a", "a"): 2, ("b", "a"): 2, ("b", "b"): 2, ("a", "b", "a"): 2, ("b", "b", "a"): 2}


def test_sequences_of_single_customers_are_not_stored(spark, monkeypatch):
    stored, cut = [], trends.cut_lineage
    monkeypatch.setattr(trends, "cut_lineage", lambda df: stored.append(cut(df)) or stored[-1])
    rows = [(c, d, k, 1) for c in range(50) for d in range(4) for k in "ab"]
    got = purchase_sequences(lines(spark, rows), 0.5).collect()
    assert len(got) == 4 + 8 + 16 and {r.customers for r in got} == {50}
    # A row for each customer, and one for each sequence.
    assert sum(df.count() for df in stored) == 50 + 2 + len(got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shared_buyers_are_within_a_tenth_of_either(spark, folder):
    source = data_dir(folder)
    con = duckdb.connect()
    for t in ("customer_orders", "order_items", "products"):
        con.sql(f"CREATE VIEW {t} AS SELECT DISTINCT * FROM '{source}/{t}.parquet'")
    exact = con.sql("""
        WITH bought AS (
          SELECT DISTINCT order_date, category, customer_id
          FROM order_items JOIN customer_orders USING (order_id) JOIN products USING (product_id)
          WHERE status <> 'cancelled' AND quantity <= 100 AND customer_id IS NOT NULL AND order_date IS NOT NULL),
        recent AS (SELECT DISTINCT order_date + n::INT AS day, category, customer_id FROM bought, range(30) r(n)
                   WHERE order_date + n::INT <= (SELECT max(order_date) FROM bought)),
        sizes AS (SELECT day, category, count(*) AS n FROM recent GROUP BY ALL),
        pair AS (SELECT a.day, a.category AS x, b.category AS y, count(*) AS n
                 FROM recent a JOIN recent b ON a.day = b.day AND a.customer_id = b.customer_id GROUP BY ALL)
        SELECT a.day, a.category, b.category, coalesce(pair.n, 0), a.n + b.n - coalesce(pair.n, 0)
        FROM sizes a JOIN sizes b ON a.day = b.day AND (a.category IS NULL OR a.category <= b.category)
        LEFT JOIN pair ON pair.day = a.day AND pair.x IS NOT DISTINCT FROM a.category AND pair.y IS NOT DISTINCT FROM b.category
    """).fetchall()
    got = {(r.day, r.category_a, r.category_b): r.buyers for r in q.shared_category_buyers(spark, source).collect()}
    assert set(got) == {tuple(r[:3]) for r in exact}
    assert all(abs(got[a, b, c] - both) <= 0.1 * either for a, b, c, both, either in exact)


def test_price_list_problems(spark):
    rows = [(1, " Bolt ", "Tools", 1.005), (2, "", None, None), (3, "x" * 151, "y" * 51, 99999999.995), (4, "a", "b", math.inf),
            (5, "a", "b", -0.001), (6, "a", "b", math.nan), (7, "a", "b", -1e30), (8, "a", "b", 99999999.99)]
    got = {r.p_partkey: (None if r.unit_price is None else str(r.unit_price), r.problems)
           for r in conform_catalogue(spark.createDataFrame(rows, PRICE_LIST.schema)).collect()}
    assert got == {
        1: ("1.01", []), 2: (None, ["missing_category", "missing_name", "missing_price"]),
        3: (None, ["long_category", "long_name", "price_overflow"]), 4: (None, ["price_overflow"]),
        5: ("0.00", ["price_not_positive"]), 6: (None, ["missing_price"]), 7: (None, ["price_not_positive", "price_overflow"]),
        8: ("99999999.99", [])}


def test_catalogue_loads_new_parts_only(spark, edge_source, out_dir):
    def deliver(*rows):
        spark.createDataFrame(rows, PRICE_LIST.schema).write.mode("overwrite").parquet(f"{edge_source}/part.parquet")

    deliver((7, "Saw", "Tools", 5.0), (3, "Nail", "Tools", 0.1), (5, "Gold", "Office", 1e9))
    assert {r.p_partkey: r.product_id for r in q.catalogue_load(spark, edge_source).collect()} == {3: 13, 7: 14, 5: None}
    deliver((7, "Saw", "Tools", 5.0), (1, "Axe", "Tools", 5.0))
    for _ in range(2):
        assert {r.p_partkey: r.product_id for r in q.catalogue_load(spark, edge_source).collect()} == {3: 13, 7: 14, 5: None, 1: 15}
    store = {n: jobs.store_table(spark, edge_source, n) for n in ("products", "catalogue_results", "catalogue_rejected")}
    assert store["products"].read().count() == 6
    assert [r.p_partkey for r in store["catalogue_rejected"].read().collect()] == [5]
    assert store["catalogue_results"].notes()["overflowing_prices"] == 1
