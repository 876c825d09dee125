"""Each planted violation is found by exactly the audit rule it breaks."""

from __future__ import annotations

import copy
import datetime as dt
from decimal import Decimal

import pytest
from order_model import EDGE, frames

from orderlens.operators import audits
from orderlens.operators.checks import check_report
from orderlens.schemas import SOURCE_TABLES, SUMMARY_SCHEMA


def report(spark, tables) -> dict[tuple[str, str], int]:
    return {(r.table_name, r.check_name): r.violations
            for r in audits.source_audit(frames(spark, tables)).collect()}


def violations(spark, tables) -> dict[tuple[str, str], int]:
    return {k: v for k, v in report(spark, tables).items() if v}


def change(table: str, index: int, **values):
    def apply(tables):
        row = list(tables[table][index])
        cols = SOURCE_TABLES[table].columns
        for k, v in values.items():
            row[cols.index(k)] = v
        tables[table][index] = tuple(row)
    return apply


def repeat(table: str, index: int):
    def apply(tables):
        tables[table].append(tables[table][index])
    return apply


CASES = [
    (change("customer_orders", 0, order_date=None), ("customer_orders", "not_null:order_date")),
    (repeat("products", 0), ("products", "primary_key:product_id")),
    (change("customers", 1, email="c1@example.com"), ("customers", "unique:email")),
    (change("order_items", 0, product_id=99), ("order_items", "foreign_key:product_id")),
    (change("order_items", 0, quantity=0), ("order_items", "positive:quantity")),
    (change("customer_orders", 0, status="refunded"), ("customer_orders", "domain:status")),
    (change("customers", 0, city="x" * 51), ("customers", "length:city")),
    (change("products", 0, unit_price=Decimal("-1.00")), ("products", "positive:unit_price")),
    (change("customer_orders", 0, customer_id=77), ("customer_orders", "foreign_key:customer_id")),
]


def test_clean_fixture_passes_every_rule(spark):
    assert violations(spark, EDGE) == {}
    assert len(report(spark, EDGE)) == 29


@pytest.mark.parametrize("plant, expected", CASES)
def test_one_violation_per_planted_change(spark, plant, expected):
    tables = copy.deepcopy(EDGE)
    plant(tables)
    assert violations(spark, tables) == {expected: 1}


def test_quarantine_names_sorted_rules(spark):
    tables = copy.deepcopy(EDGE)
    change("order_items", 0, product_id=99, quantity=-2)(tables)
    change("customers", 1, email="c1@example.com", customer_name=None)(tables)
    flagged = audits.flag_rows(frames(spark, tables))
    bad = {(r.table_name, r.row_key): r.rules for r in audits.quarantined_rows(flagged).collect()}
    assert bad == {
        ("order_items", 1): ["foreign_key:product_id", "positive:quantity"],
        ("customers", 1): ["unique:email"],
        ("customers", 2): ["not_null:customer_name", "unique:email"],
    }
    clean = audits.clean_rows(flagged)
    assert clean["order_items"].count() == len(EDGE["order_items"]) - 1
    assert clean["customers"].count() == len(EDGE["customers"]) - 2


@pytest.mark.parametrize("column, value, failing", [
    # A null id is also one row without a distinct id.
    ("customer_id", None, {"customer_id_not_null", "customer_id_unique"}),
    ("customer_name", None, {"customer_name_not_null"}),
    ("total_revenue", Decimal("0.00"), {"total_revenue_positive"}),
    ("total_revenue", Decimal("-1.00"), {"total_revenue_positive"}),
    ("total_revenue", None, {"total_revenue_positive"}),
    ("total_orders", 0, {"total_orders_positive"}),
])
def test_each_summary_check_catches_its_case(spark, column, value, failing):
    base = [(1, "Ada", None, 2, Decimal("45.00"), Decimal("22.50"), "Tools"),
            (2, "Bo", "X", 1, Decimal("1.00"), Decimal("1.00"), None)]
    idx = SUMMARY_SCHEMA.fieldNames().index(column)
    bad = [tuple(value if i == idx else v for i, v in enumerate(base[0])), base[1]]
    got = {r.check_name: r.violations for r in check_report(spark.createDataFrame(bad, SUMMARY_SCHEMA)).collect()}
    assert got == {name: (1 if name in failing else 0) for name in got}


def test_repeated_summary_row_breaks_uniqueness(spark):
    row = (1, "Ada", None, 2, Decimal("45.00"), Decimal("22.50"), "Tools")
    got = {r.check_name: r.violations for r in check_report(spark.createDataFrame([row, row], SUMMARY_SCHEMA)).collect()}
    assert got["customer_id_unique"] == 1 and sum(got.values()) == 1


def test_empty_summary_passes_every_check(spark):
    got = check_report(spark.createDataFrame([], SUMMARY_SCHEMA)).collect()
    assert len(got) == 5 and all(r.passed for r in got)


def test_audit_counts_repeats_as_stored(spark):
    tables = copy.deepcopy(EDGE)
    tables["customer_orders"].append((110, None, dt.date(2021, 1, 1), None))
    tables["customer_orders"].append((110, None, dt.date(2021, 1, 1), None))
    got = violations(spark, tables)
    assert got[("customer_orders", "not_null:customer_id")] == 2
    assert got[("customer_orders", "not_null:status")] == 2
    assert got[("customer_orders", "primary_key:order_id")] == 1


def test_quarantine_job_writes_clean_and_quarantined_rows(spark, out_dir, tmp_path):
    from order_model import write_tables

    from orderlens.plans import jobs

    tables = copy.deepcopy(EDGE)
    change("order_items", 0, product_id=99)(tables)
    repeat("order_items", 1)(tables)
    source = write_tables(spark, tables, str(tmp_path / "src"))
    bad = {(r.table_name, r.row_key) for r in jobs.write_quarantine(spark, source).collect()}
    assert bad == {("order_items", 1)}
    clean = jobs.read_checked(spark, source, "order_items", quarantined=False)
    assert clean.columns == SOURCE_TABLES["order_items"].columns
    assert sorted(r.item_id for r in clean.collect()) == list(range(2, 13))
    assert jobs.read_checked(spark, source, "customers", quarantined=False).count() == 6
