from __future__ import annotations

import datetime as dt

from order_model import EDGE, data_dir, frames
from pyspark.sql import functions as F

from orderlens.operators.customers import repeat_purchase_forecast
from orderlens.operators.joins import surviving_lines
from orderlens.plans import queries as q


def ranking(rows, value) -> float:
    """Chance that a random true row has a higher value than a random false one, ties half."""
    order = sorted(rows, key=value)
    ranks, i = {}, 0
    while i < len(order):
        j = i
        while j < len(order) and value(order[j]) == value(order[i]):
            j += 1
        ranks.update({r.customer_id: (i + j + 1) / 2 for r in order[i:j]})
        i = j
    true = [ranks[r.customer_id] for r in rows if r.bought_again]
    return (sum(true) - len(true) * (len(true) + 1) / 2) / (len(true) * (len(rows) - len(true)))


def test_forecast_is_calibrated_and_ranks_as_well_as_counting_orders(spark):
    source = data_dir("sf0.01")
    rows = q.repeat_purchase_forecast(spark, source).collect()
    assert len(rows) >= 1000
    assert abs(sum(r.probability for r in rows) - sum(r.bought_again for r in rows)) < 0.1 * len(rows)
    lines = q._dated_lines(spark, source)
    day = lines.agg(F.max("order_date")).first()[0] - dt.timedelta(90)
    counts = dict(lines.where(F.col("order_date") <= F.lit(day)).groupBy("customer_id").agg(
        F.count_distinct("order_id")).collect())
    assert ranking(rows, lambda r: r.probability) >= ranking(rows, lambda r: counts.get(r.customer_id, 0)) - 0.03


def test_later_orders_do_not_influence_a_forecast(spark):
    t = frames(spark, EDGE)
    day = dt.date(2021, 3, 5)

    def forecast(orders):
        lines = surviving_lines(orders, t["order_items"], t["products"], order_columns=("customer_id", "order_date"))
        return {r.customer_id: (r.probability, r.bought_again) for r in
                repeat_purchase_forecast(lines, orders, t["customers"], day, days=2).collect()}

    whole, cut = forecast(t["customer_orders"]), forecast(t["customer_orders"].where(F.col("order_date") <= F.lit(day)))
    assert {c: p for c, (p, _) in whole.items()} == {c: p for c, (p, _) in cut.items()}
    assert whole[2][1] and not cut[2][1]
