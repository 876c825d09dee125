"""Approximate aggregates against exact answers on the sample tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from order_model import data_dir

from orderlens.operators import sketches
from orderlens.plans import queries as q


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_buyers_within_ten_percent(spark, folder):
    source = data_dir(folder)
    lines = q._lines(spark, source)
    exact = {r.category: r.n for r in lines.groupBy("category")
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    approx = {r.category: r.buyers for r in q.approx_buyers_per_category(spark, source).collect()}
    assert approx.keys() == exact.keys()
    for cat, n in exact.items():
        assert abs(approx[cat] - n) <= 0.1 * n


def test_quantiles_rank_within_one_percent(spark):
    source = data_dir("odd")
    values = sorted(r.order_value for r in sketches.order_values(q._lines(spark, source)).collect())
    row = q.order_value_quantiles(spark, source).first()
    n = len(values)
    assert row.n_orders == n
    for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
        v = getattr(row, name)
        lo = sum(1 for x in values if x < v)
        hi = sum(1 for x in values if x <= v)
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
