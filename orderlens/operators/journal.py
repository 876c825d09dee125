"""Revenue over time, as the order change feed made it known.

A feed row has two times: when the change happened (``changed_at``) and when it
arrived (``received_at``). Of the changes that have arrived, the one that
happened last sets an order's customer and status, so a late row may change
nothing or restate the past. An order's lines don't change: its amount is either
the sum of them or, when it is cancelled, nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import is_revenue_status, line_total
from orderlens.operators.dedup import distinct_by_key
from orderlens.operators.filters import drop_suspicious
from orderlens.schemas import MONEY

BOOKING_KEY = ["order_id", "customer_id", "booked_at"]
#: Seconds of arrival time that one task looks through for one order.
ARRIVAL_BUCKET_SECONDS = 86_400


def order_amounts(items: DataFrame, products: DataFrame) -> DataFrame:
    """``order_id`` and ``amount``: what each order is worth unless it is cancelled; orders worth nothing are absent."""
    lines = distinct_by_key(drop_suspicious(items), "item_id", ["order_id", "product_id", "quantity"])
    prices = distinct_by_key(products, "product_id", ["unit_price"])
    return (lines.join(prices, "product_id").groupBy("order_id").agg(F.sum(line_total()).cast(MONEY).alias("amount"))
            .where("order_id is not null and amount <> 0"))


def _state() -> Column:
    """What a change sets, in order of precedence: the greatest one counts."""
    return F.struct("changed_at", "received_at", "status", "customer_id")


def _arrivals(updates: DataFrame) -> DataFrame:
    """Each moment at which changes of an order arrived: its state ``before`` (null if none had arrived) and ``after``.

    A running maximum inside each day of arrival, and one over the days before,
    so an order with very many changes is spread over many tasks.
    """
    moments = updates.groupBy("order_id", "received_at").agg(F.max(_state()).alias("best")).withColumn(
        "bucket", F.floor(F.unix_seconds("received_at") / ARRIVAL_BUCKET_SECONDS))
    days = Window.partitionBy("order_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = moments.groupBy("order_id", "bucket").agg(F.max("best").alias("day_best")).select(
        "order_id", "bucket", F.max("day_best").over(days).alias("carried"))
    inside = Window.partitionBy("order_id", "bucket").orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
    before = F.greatest(F.max("best").over(inside), F.col("carried"))
    return (moments.join(carried, ["order_id", "bucket"]).withColumn("before", before)
            .select("order_id", "received_at", "before", F.greatest("before", "best").alias("after")))


def revenue_bookings(orders: DataFrame, updates: DataFrame, amounts: DataFrame) -> DataFrame:
    """Signed amounts per order, customer and moment, which add up to each customer's revenue at any time.

    ``booked_at`` is null for the opening amounts, those of ``orders`` before
    any change. A change that moves an order to another customer takes the
    amount from one and gives it to the other.
    """
    def side(state: Column, sign: int) -> Column:
        counts = F.coalesce(is_revenue_status(state["status"]), F.lit(False))
        return F.struct(state["customer_id"].alias("customer_id"), F.when(counts, F.lit(sign)).otherwise(0).alias("sign"))

    stored = distinct_by_key(orders, "order_id", ["status", "customer_id"]).select(
        "order_id", F.struct("status", "customer_id").alias("first"))
    opening = stored.select("order_id", F.lit(None).cast("timestamp").alias("booked_at"), side(F.col("first"), 1).alias("side"))
    old = F.when(F.col("before").isNull(), F.col("first")).otherwise(F.struct("before.status", "before.customer_id"))
    moved = _arrivals(updates).join(stored, "order_id", "left").withColumn("old", old).select(
        "order_id", F.col("received_at").alias("booked_at"), F.explode(F.array(side(F.col("old"), -1), side(F.col("after"), 1))).alias("side"))
    signs = opening.unionByName(moved).select("order_id", "booked_at", "side.*").where("sign <> 0")
    net = signs.groupBy(*BOOKING_KEY).agg(F.sum("sign").alias("sign")).where("sign <> 0")
    return net.join(amounts, "order_id").select(*BOOKING_KEY, (F.col("amount") * F.col("sign")).cast(MONEY).alias("amount"))


def net_bookings(bookings: DataFrame) -> DataFrame:
    """One row per order, customer and moment; those that cancel out are left out."""
    return bookings.groupBy(*BOOKING_KEY).agg(F.sum("amount").cast(MONEY).alias("amount")).where("amount <> 0")


def revenue_restatements(orders: DataFrame, updates: DataFrame, amounts: DataFrame) -> DataFrame:
    """Each day's closing revenue as known on that day, and on each later day that restated it.

    ``closing_day`` is a day with a change; ``revenue`` counts the changes that
    had happened by then and arrived by ``known_on``. Every order is reduced to
    its steps in revenue by both days. Added up over all orders, these are at
    most one number for each pair of days, and running sums over both days give
    the revenue. Days are UTC.
    """
    def day(time: str) -> Column:
        return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))

    cells = updates.groupBy("order_id", day("received_at").alias("arrived"), day("changed_at").alias("closing_day")).agg(
        F.max(_state()).alias("best"))
    by_order = Window.partitionBy("order_id").orderBy("known_on")
    known = cells.select("order_id", F.col("arrived").alias("known_on")).distinct().withColumn("until", F.lead("known_on").over(by_order))
    # The order's history as known on each day on which some of it arrived.
    history = cells.join(known, "order_id").where("arrived <= known_on").groupBy("order_id", "known_on", "until", "closing_day").agg(
        F.max("best")["status"].alias("status"))

    def counts(status: str) -> Column:
        return F.coalesce(is_revenue_status(status), F.lit(False)).cast("int")

    first = distinct_by_key(orders, "order_id", ["status"]).select("order_id", counts("status").alias("first"))
    changes = Window.partitionBy("order_id", "known_on").orderBy("closing_day")
    earlier = F.coalesce(F.lag(counts("status")).over(changes), F.col("first"), F.lit(0))
    steps = (history.join(first, "order_id", "left").withColumn("step", counts("status") - earlier).where("step <> 0")
             .join(amounts, "order_id").withColumn("amount", F.col("amount") * F.col("step")))
    # What was known until the next arrival is replaced by what is known from then on.
    steps = steps.select("closing_day", F.explode(F.array(
        F.struct("known_on", "amount"), F.struct(F.col("until").alias("known_on"), (-F.col("amount")).alias("amount")))).alias("x"))
    steps = steps.select("closing_day", "x.*").where("known_on is not null").groupBy("closing_day", "known_on").agg(
        F.sum("amount").alias("amount"))

    closing = cells.select("closing_day").distinct()
    days = cells.select(F.col("arrived").alias("known_on")).union(closing).distinct()
    opening = first.where("first = 1").join(amounts, "order_id").select(F.coalesce(F.sum("amount"), F.lit(0))).scalar()
    up_to_closing = Window.partitionBy("known_on").orderBy("closing_day")
    up_to_known = Window.partitionBy("closing_day").orderBy("known_on")
    grid = (closing.join(days, F.lit(True)).join(steps, ["closing_day", "known_on"], "left")  # one row for each pair of days
            .withColumn("restated", F.sum(F.coalesce("amount", F.lit(0))).over(up_to_closing))
            .withColumn("revenue", (opening + F.sum("restated").over(up_to_known)).cast(MONEY)))
    return grid.where("known_on = closing_day or known_on > closing_day and restated <> 0").select("closing_day", "known_on", "revenue")
