from __future__ import annotations

import copy
from decimal import Decimal

import pytest
from order_model import EDGE, EDGE_SUMMARY, frames, write_tables

from orderlens.operators import aggregates as agg
from orderlens.operators.checks import ValidationError, validate
from orderlens.operators.joins import surviving_lines
from orderlens.plans import queries as q


def summary_of(spark, tables):
    t = frames(spark, tables)
    lines = surviving_lines(t["customer_orders"], t["order_items"], t["products"])
    return agg.customer_summary(lines, t["customers"])


def test_edge_summary(spark):
    got = sorted(tuple(r) for r in summary_of(spark, EDGE).collect())
    assert got == EDGE_SUMMARY


def test_summary_from_parquet_source(spark, edge_source):
    got = sorted(tuple(r) for r in q.customer_summary(spark, edge_source).collect())
    assert got == EDGE_SUMMARY


def test_transform_filters_cancelled(spark):
    # Order 102 is cancelled; counted, its 90 dice would make Games the top category.
    row = {r.customer_id: r for r in summary_of(spark, EDGE).collect()}[1]
    assert row.total_orders == 2 and row.top_category == "Tools"
    tables = copy.deepcopy(EDGE)
    tables["customer_orders"][2] = (102, 1, tables["customer_orders"][2][2], "completed")
    row = {r.customer_id: r for r in summary_of(spark, tables).collect()}[1]
    assert row.total_orders == 3 and row.top_category == "Games"


def test_transform_filters_suspicious_quantity(spark):
    rows = {r.customer_id: r for r in summary_of(spark, EDGE).collect()}
    # 100 units stay (customer 2), 101 go: customer 6's only line is dropped.
    assert rows[2].total_revenue == Decimal("1.01")
    assert 6 not in rows
    # Order 101 keeps its other line; order 103 loses its only line.
    assert rows[1].total_orders == 2


def test_validate_catches_null_customer_id(spark):
    df = summary_of(spark, EDGE)
    bad = df.selectExpr("CASE WHEN customer_id = 1 THEN NULL ELSE customer_id END AS customer_id",
                        *[c for c in df.columns if c != "customer_id"])
    with pytest.raises(ValueError) as err:
        validate(bad)
    assert "customer_id_not_null" in str(err.value)


def test_top_category_ties_and_nulls(spark):
    tables = copy.deepcopy(EDGE)
    # Customer 5 buys one wrench (10.00) and four dice (10.00): a tie, so
    # the lower name wins. A null category with the same revenue wins over both.
    assert {r.customer_id: r.top_category for r in summary_of(spark, tables).collect()}[5] == "Games"
    tables["products"].append((13, "Mystery", None, Decimal("5.00")))
    tables["order_items"].append((13, 108, 13, 2))
    row = {r.customer_id: r for r in summary_of(spark, tables).collect()}[5]
    assert row.top_category is None and row.total_orders == 2


def test_null_price_ranks_last_and_keeps_order(spark):
    tables = copy.deepcopy(EDGE)
    tables["products"].append((14, "Free sample", "Aaa", None))
    tables["order_items"].append((14, 108, 14, 1))
    row = {r.customer_id: r for r in summary_of(spark, tables).collect()}[5]
    assert row.top_category == "Games"
    assert row.total_orders == 2
    assert row.avg_order_value == Decimal("10.00")


def test_repeated_rows_count_once(spark):
    tables = copy.deepcopy(EDGE)
    for name in tables:
        tables[name] = tables[name] + tables[name][:2]
    assert sorted(tuple(r) for r in summary_of(spark, tables).collect()) == EDGE_SUMMARY


def test_empty_input_gives_empty_summary_that_passes(spark):
    empty = {name: [] for name in EDGE}
    df = summary_of(spark, empty)
    assert df.count() == 0
    assert all(validate(df).values())


def test_case_and_space_in_status_count_as_revenue(spark):
    tables = copy.deepcopy(EDGE)
    tables["customer_orders"][6] = (106, 3, tables["customer_orders"][6][2], "Cancelled")
    tables["customer_orders"].append((110, 4, None, " cancelled"))
    tables["order_items"].append((15, 110, 11, 2))
    rows = {r.customer_id: r for r in summary_of(spark, tables).collect()}
    assert rows[3].total_revenue == Decimal("10.00")
    assert rows[4].total_revenue == Decimal("5.00")


def test_source_with_missing_table_fails_naming_it(spark, tmp_path):
    folder = write_tables(spark, {k: v for k, v in EDGE.items() if k != "products"}, str(tmp_path / "t"))
    with pytest.raises(ValueError, match="products"):
        q.extract_tables(spark, folder)


def test_validation_error_names_every_failure(spark):
    df = summary_of(spark, EDGE).selectExpr(
        "customer_id", "NULL AS customer_name", "city", "0 AS total_orders",
        "total_revenue", "avg_order_value", "top_category")
    with pytest.raises(ValidationError) as err:
        validate(df)
    assert set(err.value.failed) == {"customer_name_not_null", "total_orders_positive"}


def test_summary_does_not_depend_on_partitioning(spark):
    t = frames(spark, EDGE)
    for n in (1, 5):
        parts = {k: v.repartition(n) for k, v in t.items()}
        lines = surviving_lines(parts["customer_orders"], parts["order_items"], parts["products"])
        assert sorted(tuple(r) for r in agg.customer_summary(lines, parts["customers"]).collect()) == EDGE_SUMMARY


def test_revenue_reconciles_on_sample_tables(spark):
    from order_model import data_dir

    for folder in ("sf0.01", "odd"):
        row = q.revenue_reconciliation(spark, data_dir(folder)).first()
        assert row.surviving_revenue == row.summary_revenue + row.unattributed_revenue
        total = q.customer_summary(spark, data_dir(folder)).agg({"total_revenue": "sum"}).first()[0]
        assert total == row.summary_revenue
