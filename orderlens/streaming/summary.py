"""The customer summary kept current while order lines arrive as a stream.

Order lines are the stream; orders, products and customers are tables. The lines
that counted so far are kept in a table, where a repeat is recognised however
much later it arrives, and where an order's first line can be told from others.
A micro-batch is joined with it like with any table: nothing has to be held in
memory between micro-batches, and the parts with lines of other orders are
skipped by their statistics.

A micro-batch is reduced to amounts per customer and category and to new orders
per customer, and these are added to a table of such sums. The analytics rows of
the customers it touches are then made from their sums, so no task needs all
lines of a customer. Any arrival order or batch split gives the same final table
as the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.aggregates import average_order_value, project_summary, rank_key
from orderlens.operators.dedup import distinct_by_key
from orderlens.operators.filters import drop_cancelled, drop_suspicious
from orderlens.operators.joins import join_customers, with_line_total
from orderlens.schemas import MONEY, ORDER_ITEMS, SUMMARY_SCHEMA
from orderlens.session import cut_lineage
from orderlens.sources.sinks import BucketedTable, VersionedTable
from orderlens.streaming.common import (
    applied_batch,
    earlier_rows,
    file_stream,
    id_range,
    not_among,
    run_to_end,
    start,
    tasks_for,
    upsert_buckets,
)

SUMS = ["customer_id", "is_order", "category", "amount", "orders"]
LINES = ["order_id", "item_id", "customer_id", "category", "line_total"]


def summary_deltas(lines: DataFrame, seen: DataFrame) -> DataFrame:
    """What new lines add to the sums: a row with the amount of each, and one
    for each order that has no line among the ``seen`` ones."""
    amounts = lines.select("customer_id", F.lit(False).alias("is_order"), "category",
                           F.col("line_total").alias("amount"), F.lit(0).cast("long").alias("orders"))
    firsts = not_among(lines.dropDuplicates(["order_id"]), seen, "order_id").select(
        "customer_id", F.lit(True).alias("is_order"), F.lit(None).cast("string").alias("category"),
        F.lit(None).cast(amounts.schema["amount"].dataType).alias("amount"), F.lit(1).cast("long").alias("orders"))
    return amounts.unionByName(firsts)


def added_up(sums: DataFrame) -> DataFrame:
    return sums.groupBy("customer_id", "is_order", "category").agg(
        F.sum("amount").cast(MONEY).alias("amount"), F.sum("orders").alias("orders")).select(*SUMS)


def summary_of_sums(sums: DataFrame, customers: DataFrame) -> DataFrame:
    """The analytics rows of the customers in ``sums``."""
    best = F.min(F.when(~F.col("is_order"), rank_key(F.col("amount"), F.col("category"))))
    totals = sums.groupBy("customer_id").agg(
        F.sum("orders").alias("total_orders"), F.sum("amount").cast(MONEY).alias("total_revenue"),
        best["category"].alias("top_category"))
    known = distinct_by_key(customers, "customer_id", ["customer_name", "city"])
    return project_summary(join_customers(totals, known).withColumn(
        "avg_order_value", average_order_value(F.col("total_revenue"), F.col("total_orders"))))


def run_summary_stream(spark: SparkSession, items_path: str, orders: DataFrame, products: DataFrame,
                       customers: DataFrame, table_path: str, sums_path: str, checkpoint: str, *,
                       max_files_per_trigger: int | None = None, available_now: bool = True,
                       processing_time: str | None = None):
    """Keep the analytics table at ``table_path`` current with the line stream."""
    table = BucketedTable(spark, table_path, "customer_id")
    sums = BucketedTable(spark, sums_path, "customer_id", buckets=table.buckets)
    counted = VersionedTable(spark, f"{sums_path}_lines")
    orders = drop_cancelled(orders).where("customer_id is not null").select("order_id", "customer_id")
    products = cut_lineage(distinct_by_key(products, "product_id", ["category", "unit_price"]))  # once, not in every micro-batch

    def add(batch: DataFrame, batch_id: int) -> None:
        """Count the new lines of a micro-batch; the switch that adds up the sums also names the part with these lines."""
        parts = sums.notes().get("lines", [])
        ids = id_range(batch, "order_id")
        placed = orders.where(F.col("order_id").between(*ids))
        schema = with_line_total(batch.join(placed, "order_id").join(products, "product_id")).select(*LINES).schema
        seen = earlier_rows(counted, parts, schema, "order_id", ids)
        tasks = tasks_for(batch, placed, seen)
        items = batch.repartition(tasks, "order_id").dropDuplicates(["order_id", "item_id"])
        placed = placed.repartition(tasks, "order_id").dropDuplicates(["order_id"])
        lines = with_line_total(not_among(items, seen, "order_id", "item_id").join(placed, "order_id").join(products, "product_id"))
        part = counted.stage(lines.select(*LINES))
        new = cut_lineage(added_up(summary_deltas(counted.read(schema, parts=[part]), seen)))
        touched = [r[0] for r in new.select(sums.bucket_of()).distinct().collect()]  # at most one number per bucket
        notes = {"batch": batch_id, "lines": [*parts, part]}
        if sums.exists():
            sums.replace(added_up(sums.read(buckets=touched).unionByName(new)), touched, notes)
        else:
            sums.write(new, notes)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= applied_batch(table):
            return
        if batch_id > applied_batch(sums):
            add(batch, batch_id)
        changed = counted.read(parts=sums.notes()["lines"][-1:]).select("customer_id").distinct()
        touched = [r[0] for r in changed.select(sums.bucket_of()).distinct().collect()]
        own = sums.read(buckets=touched).join(changed, "customer_id", "left_semi")
        upsert_buckets(table, cut_lineage(summary_of_sums(own, customers)), batch_id)

    items = drop_suspicious(file_stream(spark, items_path, ORDER_ITEMS.schema, max_files_per_trigger=max_files_per_trigger))
    query = start(items.where("order_id is not null"), handle, checkpoint, available_now=available_now, processing_time=processing_time)
    if available_now:
        run_to_end(query)
        if not table.exists():
            table.write(spark.createDataFrame([], SUMMARY_SCHEMA), notes={"batch": -1})
    return query
