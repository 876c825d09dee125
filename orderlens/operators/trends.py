"""Sales over time: how long customers wait before they buy again, and days out of the ordinary.

``lines`` are surviving order lines with ``order_date`` (see
:func:`orderlens.operators.joins.surviving_lines`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.schemas import MONEY
from orderlens.session import cut_lineage

WEEKS = 13  # that tell what is usual


def time_to_next_order(lines: DataFrame) -> DataFrame:
    """After how many days customers order again, with those who haven't yet as open cases.

    ``waiting`` customers had not ordered for ``days`` days, ``ordered`` of them
    did then, and ``not_yet`` is the estimated share (by Kaplan and Meier) that
    takes longer. Each buying day starts a wait; a customer's last one is open
    until the latest buying day of all. Waits are counted by length before they
    are ranked, so only one row for each length is in one task.
    """
    buying = lines.where("customer_id is not null and order_date is not null").select("customer_id", "order_date").distinct()
    latest = buying.select(F.max("order_date")).scalar()
    following = F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    waits = buying.withColumn("next", following).select(
        F.date_diff(F.coalesce("next", latest), "order_date").alias("days"), F.col("next").isNotNull().cast("long").alias("ended"))
    lengths = waits.groupBy("days").agg(F.count(F.lit(1)).alias("waits"), F.sum("ended").alias("ordered"))
    longer = F.sum("waits").over(Window.orderBy(F.col("days").desc()))
    kept = 1 - F.col("ordered") / F.col("waiting")
    # A product of shares: zero from the day on which all who waited ordered.
    logs = F.sum(F.when(kept > 0, F.ln(kept)).otherwise(0.0)).over(Window.orderBy("days"))
    none_left = F.max((kept == 0).cast("int")).over(Window.orderBy("days")) == 1
    return lengths.withColumn("waiting", longer).where("ordered > 0").select(
        "days", "waiting", "ordered", F.when(none_left, 0.0).otherwise(F.exp(logs)).alias("not_yet"))


def unusual_revenue_days(lines: DataFrame, factor: int = 8) -> DataFrame:
    """Every calendar day's revenue against what its weekday usually brings.

    ``expected`` is the median of the same weekday in the 13 weeks before, and
    ``spread`` the median distance of these from it. A day is ``unusual`` if it
    is further away than ``factor`` spreads. The first 13 weeks have nothing to
    compare with. Lines are added up by day first; what follows has one row a day.
    """
    daily = lines.where("order_date is not null").groupBy(F.col("order_date").alias("day")).agg(F.sum("line_total").alias("sold"))
    days = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null").select(
        F.explode(F.sequence("first", "last")).alias("day"))
    revenue = days.join(daily, "day", "left").select("day", F.coalesce("sold", F.lit(0)).cast(MONEY).alias("revenue"))
    weekday = Window.partitionBy(F.dayofweek("day")).orderBy("day").rowsBetween(-WEEKS, -1)
    known = revenue.withColumn("earlier", F.array_sort(F.collect_list("revenue").over(weekday)))
    middle = WEEKS // 2
    full = F.size("earlier") == WEEKS
    known = known.withColumn("expected", F.when(full, F.col("earlier")[middle]))
    distances = F.array_sort(F.transform("earlier", lambda x: F.abs(x - F.col("expected"))))
    known = known.withColumn("spread", F.when(full, distances[middle]).cast(MONEY))
    return known.select("day", "revenue", "expected", "spread",
                        (F.abs(F.col("revenue") - F.col("expected")) > factor * F.col("spread")).alias("unusual"))


def purchase_sequences(lines: DataFrame, least_share: float = 0.05, longest: int = 4) -> DataFrame:
    """Orders of categories, each bought on a later day than the one before, that many customers follow.

    Sequences grow by one category at a time. For each customer and sequence
    only the earliest day on which it can be complete is kept, as whatever
    follows any later completion follows that one too. A sequence that fewer
    than ``least_share`` of all customers follow isn't extended.

    Each customer's buying days are stored once. The sequences that a customer
    follows are made from them anew for each length and only counted, never
    stored or shuffled, as they are many times as large.
    """
    bought = lines.where("customer_id is not null and order_date is not null and category is not null")
    days = bought.groupBy("customer_id", "category").agg(F.array_sort(F.collect_set("order_date")).alias("days"))
    histories = cut_lineage(days.groupBy("customer_id").agg(F.collect_list(F.struct("category", "days")).alias("history")).select("history"))
    buyers = histories.count()
    reached = histories.select("history", F.explode("history").alias("next")).select(
        "history", F.array("next.category").alias("sequence"), F.col("next.days")[0].alias("day"))
    found = []
    for length in range(1, longest + 1):
        if length > 1:
            open_categories = F.filter("history", lambda h: F.element_at(h["days"], -1) > F.col("day"))
            later = F.filter("next.days", lambda d: d > F.col("day"))
            reached = reached.select("history", "sequence", "day", F.explode(open_categories).alias("next")).select(
                "history", F.concat("sequence", F.array("next.category")).alias("sequence"), later[0].alias("day"))
        usual = cut_lineage(reached.groupBy("sequence").agg(F.count(F.lit(1)).alias("customers"))
                            .withColumn("share", F.col("customers") / F.lit(buyers)).where(F.col("share") >= least_share))
        # Their number depends on the share and the categories, not on how many customers there are.
        reached = reached.join(F.broadcast(usual.select("sequence")), "sequence", "left_semi")
        if length > 1:
            found.append(usual)
    return reduce(DataFrame.unionByName, found)


def shared_category_buyers(lines: DataFrame, days: int = 30) -> DataFrame:
    """Day by day, about how many customers bought in both of two categories within the last ``days`` days.

    Each day's buyers of a category are kept as a sketch of bounded size.
    Sketches of the last days are merged and intersected, so no customer is
    looked at twice, and a new day costs only its own lines. The error is a few
    percent of the customers of either category.
    """
    bought = lines.where("customer_id is not null and order_date is not null")
    daily = bought.groupBy(F.col("order_date").alias("day"), "category").agg(F.theta_sketch_agg("customer_id", 12).alias("sketch"))
    daily = cut_lineage(daily)
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("date"))
    grid = calendar.join(daily.select(F.col("category").alias("name")).distinct(), F.lit(True))  # one row for each day and category
    recent = Window.partitionBy("name").orderBy(F.unix_date("date")).rangeBetween(1 - days, 0)
    merged = grid.join(daily, (F.col("date") == F.col("day")) & F.col("name").eqNullSafe(F.col("category")), "left").select(
        "date", "name", F.count("sketch").over(recent).alias("active"), F.theta_union_agg("sketch", 12).over(recent).alias("buyers"))
    merged = cut_lineage(merged.where("active > 0").select(F.col("date").alias("day"), F.col("name").alias("category"), "buyers"))
    a, b = (merged.select("day", F.col("category").alias(f"category_{n}"), F.col("buyers").alias(f"buyers_{n}")) for n in "ab")
    ordered = F.col("category_a").isNull() | (F.col("category_a") <= F.col("category_b"))
    return a.join(b, "day").where(ordered).select(
        "day", "category_a", "category_b", F.theta_sketch_estimate(F.theta_intersection("buyers_a", "buyers_b")).alias("buyers"))
