"""The order change feed: applying it, and reporting on late changes.

Each feed row sets an order's customer, date and status from ``changed_at``
on. The current state of an order is its latest change: the greatest
``changed_at``, then the greatest ``received_at``. That is a per-order
maximum, so it is computed with an aggregation (combined inside map tasks)
rather than a window: an order with a huge number of changes costs one
row per task before the shuffle, and the result does not depend on the
order rows arrive in, on batching, or on applying the feed twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import null_safe_differs
from orderlens.operators.dedup import distinct_rows

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "status"]
# Seconds per bucket of change time when looking for newer changes of one
# order; keeps one busy order from landing whole in one window partition.
CHANGE_BUCKET_SECONDS = 86_400


def _latest(priority: Column, changed_at: Column, received_at: Column) -> Column:
    # Field order is the precedence: later fields only break ties.
    return F.struct(priority.alias("priority"), changed_at.alias("changed_at"),
                    received_at.alias("received_at"), F.col("customer_id").alias("customer_id"),
                    F.col("order_date").alias("order_date"), F.col("status").alias("status"))


def latest_changes(updates: DataFrame) -> DataFrame:
    """Per order in the feed, its winning change with ``changed_at``."""
    best = F.max(_latest(F.lit(1), F.col("changed_at"), F.col("received_at"))).alias("w")
    return (updates.groupBy("order_id").agg(best)
            .select("order_id", "w.customer_id", "w.order_date", "w.status", "w.changed_at"))


CHANGE_TIMES = ["changed_at", "received_at"]


def apply_changes(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Orders after applying the feed: each order in the feed takes its latest
    change (new orders are added); other orders keep their stored row.

    The result also has the ``changed_at`` and ``received_at`` of the change
    each row comes from, null for a row of the snapshot. ``orders`` may be such
    a result: a feed row then wins only if it is later than the one stored, so
    deliveries may come in any order, in parts or again.
    """
    if "changed_at" not in orders.columns:
        orders = orders.withColumns({c: F.lit(None).cast("timestamp") for c in CHANGE_TIMES})
    known = F.col("changed_at").isNotNull().cast("int")
    rows = orders.select("order_id", _latest(known, *map(F.col, CHANGE_TIMES)).alias("v")).unionByName(
        updates.select("order_id", _latest(F.lit(1), *map(F.col, CHANGE_TIMES)).alias("v")))
    return rows.groupBy("order_id").agg(F.max("v").alias("w")).select(
        *(F.col("order_id") if c == "order_id" else F.col(f"w.{c}") for c in ORDER_COLUMNS + CHANGE_TIMES))


def customers_of_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers who own an order, before or after, that differs between the two."""
    both = before.select(*ORDER_COLUMNS, F.lit(1).alias("side")).unionByName(
        after.select(*ORDER_COLUMNS, F.lit(2).alias("side")))
    changed = both.groupBy(*ORDER_COLUMNS).agg(F.bit_or("side").alias("sides")).where("sides <> 3")
    return changed.where("customer_id is not null").select("customer_id").distinct()


def late_changes(updates: DataFrame, lateness_seconds: int = 86_400,
                 bucket_seconds: int = CHANGE_BUCKET_SECONDS) -> DataFrame:
    """Distinct feed rows received more than ``lateness_seconds`` after they
    happened, with the delay in whole seconds and ``superseded``: whether a
    change of the same order with a later ``changed_at`` had already
    arrived (a smaller ``received_at``).

    For every row we need the earliest arrival among strictly newer changes
    of its order. Rows are split by order and change-time bucket: inside a
    bucket a running minimum over newer rows answers it; across buckets a
    per-bucket minimum, reduced to one row per (order, bucket) and carried
    over later buckets, completes it.
    """
    rows = distinct_rows(updates).withColumn(
        "_changed_us", F.unix_micros("changed_at")).withColumn(
        "_bucket", F.floor(F.col("_changed_us") / F.lit(bucket_seconds * 1_000_000)))
    newer_in_bucket = (Window.partitionBy("order_id", "_bucket").orderBy(F.col("_changed_us").desc())
                       .rangeBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_first_newer_here", F.min("received_at").over(newer_in_bucket))
    per_bucket = rows.groupBy("order_id", "_bucket").agg(F.min("received_at").alias("_bucket_first"))
    later_buckets = (Window.partitionBy("order_id").orderBy(F.col("_bucket").desc())
                     .rowsBetween(Window.unboundedPreceding, -1))
    carried = per_bucket.select("order_id", "_bucket",
                                F.min("_bucket_first").over(later_buckets).alias("_first_newer_later"))
    delay = F.unix_micros("received_at") - F.col("_changed_us")
    late = rows.where(delay > F.lit(lateness_seconds * 1_000_000))
    first_newer = F.least(F.col("_first_newer_here"), F.col("_first_newer_later"))
    return (late.join(carried, ["order_id", "_bucket"], "inner")
            .select("order_id", "status", "changed_at", "received_at",
                    F.floor(delay / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
                    F.coalesce(first_newer < F.col("received_at"), F.lit(False)).alias("superseded")))


def summary_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers whose summary row differs between ``before`` and ``after``,
    with ``change`` (added, removed, updated) and before/after values."""
    cols = [c for c in before.columns if c != "customer_id"]
    b = before.select("customer_id", *[F.col(c).alias(f"{c}_before") for c in cols],
                      F.lit(True).alias("_in_before"))
    a = after.select("customer_id", *[F.col(c).alias(f"{c}_after") for c in cols],
                     F.lit(True).alias("_in_after"))
    both = b.join(a, "customer_id", "full_outer")
    differs = F.lit(False)
    for c in cols:
        differs = differs | null_safe_differs(F.col(f"{c}_before"), F.col(f"{c}_after"))
    change = (F.when(F.col("_in_before").isNull(), F.lit("added"))
              .when(F.col("_in_after").isNull(), F.lit("removed"))
              .otherwise(F.lit("updated")))
    return (both.where(F.col("_in_before").isNull() | F.col("_in_after").isNull() | differs)
            .select("customer_id", change.alias("change"),
                    "total_orders_before", "total_orders_after",
                    "total_revenue_before", "total_revenue_after",
                    "top_category_before", "top_category_after"))


def status_history(updates: DataFrame) -> DataFrame:
    """Each order's periods of one status, from the feed: ``valid_from`` the
    change that began it to ``valid_to``, null for the last.

    Changes at the same time count as one, the latest received. Late rows take
    their place by ``changed_at``.
    """
    changes = updates.groupBy("order_id", "changed_at").agg(
        F.max(F.struct("received_at", "status")).alias("last")).select("order_id", "changed_at", "last.status")
    order = Window.partitionBy("order_id").orderBy("changed_at")
    previous = F.lag(F.struct("status")).over(order)
    begins = previous.isNull() | ~previous["status"].eqNullSafe(F.col("status"))
    return (changes.withColumn("begins", begins).where("begins")
            .select("order_id", "status", F.col("changed_at").alias("valid_from"),
                    F.lead("changed_at").over(order).alias("valid_to")))
