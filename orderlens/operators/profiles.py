"""Profiles of what the analytics keep and drop.

These reports explain the summary: how orders split by status, which
lines are dropped and why, which orders contribute nothing, and where
surviving revenue goes. Each one is a few aggregations; reductions keyed
by customer run before any join with the customers table, so a customer
with a very large share of orders is reduced inside map tasks first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import is_plausible_quantity, is_revenue_status, line_total
from orderlens.operators.aggregates import customer_summary
from orderlens.operators.dedup import distinct_rows
from orderlens.operators.filters import revenue_orders
from orderlens.operators.joins import join_catalogue, surviving_lines
from orderlens.schemas import CANCELLED, MAX_PLAUSIBLE_QUANTITY, MONEY


def status_profile(orders: DataFrame) -> DataFrame:
    """Distinct orders per status value as stored (null is one group) and
    each value's share of all distinct orders.

    The share's denominator is a window sum over the per-status rows,
    one row per distinct status value.
    """
    per_status = (distinct_rows(orders, ["order_id", "status"]).groupBy("status")
                  .agg(F.count_distinct("order_id").alias("orders")))
    everything = Window.partitionBy()
    return per_status.withColumn(
        "share", (F.col("orders") / F.sum("orders").over(everything)).cast("double"))


def excluded_lines(orders: DataFrame, items: DataFrame,
                   max_quantity: int = MAX_PLAUSIBLE_QUANTITY) -> DataFrame:
    """Lines of existing orders that the analytics drop, with a flag for
    each reason: cancelled order, quantity above the limit, null status or
    quantity."""
    o = distinct_rows(orders, ["order_id", "status"])
    i = distinct_rows(items)
    joined = i.join(o, "order_id", "inner")
    flags = joined.select(
        "item_id", "order_id", "status", "quantity",
        F.coalesce(F.col("status") == F.lit(CANCELLED), F.lit(False)).alias("is_cancelled"),
        F.coalesce(F.col("quantity") > F.lit(max_quantity), F.lit(False)).alias("over_limit"),
        (F.col("status").isNull() | F.col("quantity").isNull()).alias("has_null"))
    return flags.where(F.col("is_cancelled") | F.col("over_limit") | F.col("has_null"))


def orders_without_lines(orders: DataFrame, items: DataFrame, products: DataFrame,
                         max_quantity: int = MAX_PLAUSIBLE_QUANTITY) -> DataFrame:
    """Non-cancelled orders with no surviving line; ``has_lines`` tells an
    order whose lines were all dropped from one that has none at all.

    Lines are reduced to one row per order (any line, any surviving line)
    before meeting the orders, so the join is one-to-one.
    """
    products_known = distinct_rows(products, ["product_id"]).withColumn("_known", F.lit(True))
    per_order = (distinct_rows(items).where(F.col("order_id").isNotNull())
                 .join(products_known, "product_id", "left")
                 .groupBy("order_id")
                 .agg(F.bool_or(is_plausible_quantity("quantity", max_quantity)
                                & F.col("_known").isNotNull()).alias("_survives")))
    o = revenue_orders(orders, ["order_id", "customer_id", "status"])
    joined = o.join(per_order, "order_id", "left")
    return (joined.where(~F.coalesce(F.col("_survives"), F.lit(False)))
            .select("order_id", "customer_id", "status",
                    F.col("_survives").isNotNull().alias("has_lines")))


def revenue_reconciliation(customers: DataFrame, products: DataFrame, orders: DataFrame,
                           items: DataFrame, max_quantity: int = MAX_PLAUSIBLE_QUANTITY) -> DataFrame:
    """One row reconciling line revenue with the summary.

    ``surviving_revenue = summary_revenue + unattributed_revenue``, where the
    summary holds the lines of known customers and the rest belongs to
    orders with a null or unknown customer. The summary's revenue is read from
    the summary itself, so a fault there breaks the equation.
    """
    summary = customer_summary(surviving_lines(orders, items, products), customers)
    o = distinct_rows(orders, ["order_id", "customer_id", "status"]) \
        .where(is_revenue_status("status")).select("order_id", "customer_id", F.lit(True).alias("_order_ok"))
    p = distinct_rows(products, ["product_id", "unit_price"]).withColumn("_product_ok", F.lit(True))
    lines = join_catalogue(distinct_rows(items).join(o, "order_id", "left"), p, items, "left")
    survives = (F.col("_order_ok").isNotNull() & F.col("_product_ok").isNotNull()
                & is_plausible_quantity("quantity", max_quantity))
    per_customer = lines.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(survives).alias("surviving"),
        F.sum(F.when(survives, line_total("quantity", "unit_price"))).alias("revenue"))
    known = distinct_rows(customers, ["customer_id"]).withColumn("_customer_ok", F.lit(True))
    attributed = per_customer.join(known, "customer_id", "left")
    zero = F.lit(0).cast(MONEY)
    return attributed.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("distinct_lines"),
        F.coalesce(F.sum("surviving"), F.lit(0)).cast("bigint").alias("surviving_lines"),
        F.coalesce(F.sum("revenue").cast(MONEY), zero).alias("surviving_revenue"),
        F.coalesce(summary.select(F.sum("total_revenue")).scalar().cast(MONEY), zero).alias("summary_revenue"),
        F.coalesce(F.sum(F.when(F.col("_customer_ok").isNull(), F.col("revenue"))).cast(MONEY),
                   zero).alias("unattributed_revenue"))


def category_monthly_revenue(lines: DataFrame) -> DataFrame:
    """Per order month and category of surviving lines: revenue, distinct
    orders and distinct buyers.

    Lines are first reduced to one row per month, category and order, which
    has one buyer, so orders are counted and only buyers need a distinct count.
    """
    per_order = (lines.withColumn("month", F.trunc("order_date", "month"))
                 .groupBy("month", "category", "order_id", "customer_id")
                 .agg(F.sum("line_total").alias("order_revenue")))
    return (per_order.groupBy("month", "category")
            .agg(F.sum("order_revenue").cast(MONEY).alias("revenue"),
                 F.count("order_id").alias("orders"),
                 F.count_distinct("customer_id").alias("buyers")))
