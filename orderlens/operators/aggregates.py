"""Customer-level aggregates over surviving order lines.

``lines`` below is the output of :func:`orderlens.operators.joins.surviving_lines`:
one row per surviving order line with ``customer_id``, ``order_id``,
``category`` and ``line_total``.

The full summary is built in one pass over the lines: a grouping-sets
aggregate computes both the (customer, order) and the (customer, category)
grain from a single scan and join, and a second aggregate per customer
reduces them. Both aggregates combine partially inside map tasks, so a
customer holding a large share of all orders is reduced before the shuffle.
No per-customer lists are built, so memory does not grow with one
customer's orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import round_half_up_cents
from orderlens.operators.dedup import distinct_by_key
from orderlens.operators.joins import join_customers
from orderlens.schemas import MONEY, SUMMARY_COLUMNS


def _money(c: Column) -> Column:
    return c.cast(MONEY)


def rank_key(revenue: Column, category: Column) -> Column:
    """Sort key whose minimum is the top category: highest revenue first, a
    null revenue last, ties to the lowest category with null lowest.

    Struct fields compare left to right with nulls first, which gives the
    null-category rule for free.
    """
    return F.struct(revenue.isNull().alias("no_revenue"), (-revenue).alias("neg_revenue"),
                    category.alias("category"))


def average_order_value(total_revenue: Column, total_orders: Column) -> Column:
    """Revenue per distinct order, rounded half-up to cents.

    The division runs on decimal(18,2) / decimal(19,0), whose exact quotient
    keeps 22 decimal places, so the half-up rounding never sees an already
    rounded value, however many orders a customer has.
    """
    return round_half_up_cents(total_revenue.cast(MONEY) / total_orders.cast("decimal(19,0)"))


def _attributed(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("customer_id").isNotNull())


def total_orders(lines: DataFrame) -> DataFrame:
    """Per customer, distinct orders with a surviving line."""
    return (_attributed(lines).groupBy("customer_id")
            .agg(F.count_distinct("order_id").alias("total_orders")))


def total_revenue(lines: DataFrame) -> DataFrame:
    """Per customer, the exact sum of non-null line totals (null if none)."""
    return (_attributed(lines).groupBy("customer_id")
            .agg(_money(F.sum("line_total")).alias("total_revenue")))


def order_totals(lines: DataFrame) -> DataFrame:
    """Per customer: distinct orders, revenue and revenue per order.

    Lines are first reduced to one row per (customer, order), then to one
    row per customer, so the distinct count is two plain aggregates.
    """
    per_order = (_attributed(lines).groupBy("customer_id", "order_id")
                 .agg(F.sum("line_total").alias("order_total")))
    return (per_order.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 _money(F.sum("order_total")).alias("total_revenue"))
            .withColumn("avg_order_value",
                        average_order_value(F.col("total_revenue"), F.col("total_orders"))))


def category_revenue(lines: DataFrame) -> DataFrame:
    """Per (customer, category), the revenue of surviving lines; categories
    compare as stored and null is a category of its own."""
    return (_attributed(lines).groupBy("customer_id", "category")
            .agg(_money(F.sum("line_total")).alias("revenue")))


def top_category(category_rev: DataFrame) -> DataFrame:
    """Per customer, the category with the greatest revenue and that revenue."""
    best = F.min(rank_key(F.col("revenue"), F.col("category"))).alias("best")
    return (category_rev.groupBy("customer_id").agg(best)
            .select("customer_id", F.col("best.category").alias("top_category"),
                    _money(-F.col("best.neg_revenue")).alias("top_revenue")))


def customer_aggregates(lines: DataFrame) -> DataFrame:
    """Per customer with a surviving line: total_orders, total_revenue,
    avg_order_value and top_category, from one scan of the lines.

    A grouping-sets aggregate yields (customer, order) rows and (customer,
    category) rows in one shuffle; ``grouping_id`` tells the grains apart
    in the per-customer reduction that follows.
    """
    grains = (_attributed(lines)
              .groupingSets([["customer_id", "order_id"], ["customer_id", "category"]],
                            "customer_id", "order_id", "category")
              .agg(F.sum("line_total").alias("amount"), F.grouping_id().alias("grain")))
    # grouping_id bit set for each column absent from the grouping set:
    # (customer_id, order_id) misses category -> 1; (customer_id, category) misses order_id -> 2.
    is_order = F.col("grain") == F.lit(1)
    is_category = F.col("grain") == F.lit(2)
    per_customer = grains.groupBy("customer_id").agg(
        F.count_if(is_order).alias("total_orders"),
        _money(F.sum(F.when(is_order, F.col("amount")))).alias("total_revenue"),
        F.min(F.when(is_category, rank_key(F.col("amount"), F.col("category")))).alias("best"),
    )
    return per_customer.select(
        "customer_id", "total_orders", "total_revenue",
        average_order_value(F.col("total_revenue"), F.col("total_orders")).alias("avg_order_value"),
        F.col("best.category").alias("top_category"))


def customer_summary(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """One analytics row per known customer with a surviving line.

    The customer join runs after the aggregation, on one row per customer;
    repeated customer rows count once. Both sides come out hash-partitioned
    on ``customer_id``, so the join itself shuffles nothing more.
    """
    known = distinct_by_key(customers, "customer_id", ["customer_name", "city"])
    return project_summary(join_customers(customer_aggregates(lines), known))


def project_summary(df: DataFrame) -> DataFrame:
    """The seven summary columns, in order, with their declared types."""
    return df.select(
        F.col("customer_id").cast("bigint"), F.col("customer_name").cast("string"),
        F.col("city").cast("string"), F.col("total_orders").cast("bigint"),
        _money(F.col("total_revenue")).alias("total_revenue"),
        _money(F.col("avg_order_value")).alias("avg_order_value"),
        F.col("top_category").cast("string"),
    ).select(*SUMMARY_COLUMNS)
