"""Customer behaviour for campaigns: who went quiet, who comes back, who buys most.

``lines`` are surviving order lines with ``order_date`` (see
:func:`orderlens.operators.joins.surviving_lines`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.dedup import distinct_by_key
from orderlens.operators.keys import count_smaller
from orderlens.schemas import MONEY
from orderlens.session import cut_lineage


def surviving_orders(lines: DataFrame) -> DataFrame:
    """One row per order with a surviving line, with its ``revenue``."""
    return lines.groupBy("order_id", "customer_id", "order_date").agg(F.sum("line_total").alias("revenue"))


def _per_customer(lines: DataFrame) -> DataFrame:
    return surviving_orders(lines).where("customer_id is not null").groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"), F.count(F.lit(1)).alias("total_orders"),
        F.sum("revenue").cast(MONEY).alias("total_revenue"))


def stale_customers(lines: DataFrame, orders: DataFrame, customers: DataFrame, days: int = 90) -> DataFrame:
    """Known customers without a surviving order in the last ``days`` days
    before the latest order date, with their last order and lifetime revenue."""
    latest = orders.select(F.max("order_date")).scalar()
    known = distinct_by_key(customers, "customer_id", [])
    quiet = F.coalesce(F.col("last_order_date") <= F.date_sub(latest, days), F.lit(True))
    return known.join(_per_customer(lines), "customer_id", "left").where(quiet).select(
        "customer_id", "last_order_date", F.coalesce("total_revenue", F.lit(0)).cast(MONEY).alias("lifetime_revenue"))


def cohort_retention(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """For customers registered in the same month, the share with a surviving
    order in each later month, up to the latest with any order."""
    def month(date: str) -> Column:
        return F.trunc(date, "month")

    orders = surviving_orders(lines)
    latest = orders.select(month(F.max("order_date"))).scalar()
    members = distinct_by_key(customers, "customer_id", ["registration_date"]).where(
        "registration_date is not null").select("customer_id", month("registration_date").alias("cohort_month"))
    sizes = members.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size")).where(
        F.col("cohort_month") < latest)
    grid = sizes.withColumn("order_month", F.explode(F.sequence(
        F.add_months("cohort_month", 1), latest, F.expr("interval 1 month"))))
    buyers = (orders.select("customer_id", month("order_date").alias("order_month")).distinct()
              .join(members, "customer_id").groupBy("cohort_month", "order_month").agg(F.count(F.lit(1)).alias("buyers")))
    return grid.join(buyers, ["cohort_month", "order_month"], "left").select(
        "cohort_month", "order_month", "cohort_size", F.coalesce("buyers", F.lit(0)).alias("buyers"),
        (F.coalesce("buyers", F.lit(0)) / F.col("cohort_size")).alias("retention"))


def rfm_scores(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Every buying customer scored from 1 to 5 on the last order date, the
    number of orders and the revenue: the fifth of customers it is ahead of.

    Equal values score equally and null is lowest. Values are ranked range by
    range, so no task sees all customers.
    """
    out = _per_customer(lines).join(distinct_by_key(customers, "customer_id", []), "customer_id")
    for value in ("last_order_date", "total_orders", "total_revenue"):
        out = count_smaller(out, value, f"below_{value}")
    rows = out.select(F.count(F.lit(1))).scalar()

    def score(value: str, name: str) -> Column:
        return (F.lit(1) + F.floor(F.lit(5) * F.col(f"below_{value}") / rows)).cast("int").alias(name)

    return out.select("customer_id", "last_order_date", "total_orders", "total_revenue",
                      score("last_order_date", "recency_score"), score("total_orders", "frequency_score"),
                      score("total_revenue", "revenue_score"))


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products in the same order, with the number of orders and the
    lift: how many times more often than if they sold independently.

    Pairs are formed within an order, and counted before they are shuffled.
    """
    bought = lines.select("order_id", "product_id").distinct()
    first, second = (bought.withColumnRenamed("product_id", n) for n in ("product_a", "product_b"))
    pairs = (first.join(second, "order_id").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")))
    sold = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = bought.select(F.count_distinct("order_id")).scalar()
    return (pairs.join(sold.toDF("product_a", "n_a"), "product_a").join(sold.toDF("product_b", "n_b"), "product_b")
            .select("product_a", "product_b", "orders",
                    (F.col("orders").cast("double") * total / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift")))


def _buyers_on(orders: DataFrame, day: dt.date, days: int) -> DataFrame:
    """Customers with an order up to ``day``, their number of orders, and
    whether another follows within ``days`` days."""
    past = F.col("order_date") <= F.lit(day)
    return (orders.where(F.col("order_date") <= F.date_add(F.lit(day), days)).groupBy("customer_id")
            .agg(F.count_if(past).alias("n"), F.coalesce(F.bool_or(~past), F.lit(False)).alias("bought_again"))
            .where("n > 0"))


def repeat_purchase_forecast(lines: DataFrame, orders: DataFrame, customers: DataFrame, day: dt.date | None = None,
                             days: int = 90) -> DataFrame:
    """How likely each customer is to buy again within ``days`` days after
    ``day``, and whether they did.

    Learned from what happened in the ``days`` days before ``day``: a logistic
    curve over the number of earlier orders, which never falls. It is fitted on
    one row for each such number. ``day`` is by default so long before the
    latest order date that the forecast can be checked.
    """
    if day is None:
        latest = orders.agg(F.max("order_date")).first()[0] or dt.date.today()
        day = latest - dt.timedelta(days)
    placed = cut_lineage(surviving_orders(lines).join(distinct_by_key(customers, "customer_id", []), "customer_id"))
    size = array_to_vector(F.array(F.log("n").cast("double"))).alias("features")
    earlier = _buyers_on(placed, day - dt.timedelta(days), days).groupBy("n", "bought_again").count()
    known = earlier.select(size, F.col("bought_again").cast("double").alias("label"), F.col("count").cast("double").alias("weight"))
    rows = _buyers_on(placed, day, days)
    if known.select("label").distinct().count() < 2:  # nothing to tell customers apart by
        share = known.agg(F.avg("label")).first()[0]
        return rows.select("customer_id", F.lit(0.5 if share is None else share).alias("probability"), "bought_again")
    model = LogisticRegression(weightCol="weight", lowerBoundsOnCoefficients=DenseMatrix(1, 1, [0.0])).fit(known)
    odds = F.exp(F.lit(float(model.intercept)) + F.lit(float(model.coefficients[0])) * F.log("n"))
    return rows.select("customer_id", (odds / (1 + odds)).alias("probability"), "bought_again")
