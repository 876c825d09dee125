"""The physical plans keep the properties the design relies on."""

from __future__ import annotations

import contextlib
import io

import pytest
from order_model import data_dir

from orderlens.plans import queries as q

LAZY_QUERIES = [
    "customer_summary", "line_total", "filter_cancelled", "filter_suspicious_quantity",
    "join_order_items", "join_products", "join_customers", "total_orders", "total_revenue",
    "avg_order_value", "category_revenue", "top_category", "check_not_null", "audit_not_null",
    "audit_primary_key", "audit_unique_email", "audit_foreign_key", "audit_positive",
    "audit_status_domain", "audit_type_bounds", "order_status_profile", "excluded_lines",
    "orders_without_lines", "revenue_reconciliation", "approx_buyers_per_category",
    "order_value_quantiles", "typed_ingest", "late_order_updates", "summary_change_set",
    "category_monthly_revenue", "summary_projection", "audit_unique",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_summary_scans_each_table_once_with_pushed_filters(spark):
    text = plan_text(q.customer_summary(spark, data_dir("sf0.01")))
    for table in ("order_items", "customer_orders", "products", "customers"):
        assert text.count(f"{table}.parquet]") == 1, table
    assert "LessThanOrEqual(quantity,100)" in text
    assert "Not(EqualTo(status,cancelled))" in text
    # Column pruning: the email and dates never leave the scans.
    assert "email" not in text and "registration_date" not in text


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_no_python_udf_or_cartesian_product(spark, name):
    text = plan_text(getattr(q, name)(spark, data_dir("sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad
