"""The fact table of order lines, kept current from two streams: orders and their lines.

A line may come long before its order or after it. Orders are kept in a table,
lines without an order among the waiting ones, so no arrival is too late.
Repeats are recognised by their key, however far apart they come. A micro-batch
is joined with what is there like any other table: nothing has to be held in
memory between micro-batches, and the parts of other orders are skipped by their
statistics.

A line enters the table in the micro-batch that completes it, once: the switch
that adds a micro-batch's lines also names the orders and waiting lines that it
left, so a stop keeps all of them or none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.dedup import distinct_by_key
from orderlens.operators.filters import drop_cancelled, drop_suspicious
from orderlens.operators.joins import ITEM_COLUMNS, ORDER_COLUMNS, with_line_total
from orderlens.schemas import ORDER_ITEMS, ORDERS
from orderlens.session import cut_lineage
from orderlens.sources.sinks import VersionedTable
from orderlens.streaming.common import (
    applied_batch,
    earlier_rows,
    file_stream,
    id_range,
    not_among,
    run_to_end,
    start,
    tasks_for,
)


def with_orders(lines: DataFrame, orders: DataFrame, how: str) -> DataFrame:
    """``lines`` with their orders' attributes and ``placed``, whether there is an order."""
    found = orders.select(*ORDER_COLUMNS, F.lit(True).alias("found"))
    return lines.drop(*(c for c in ORDER_COLUMNS if c != "order_id")).join(found, "order_id", how).withColumn(
        "placed", F.col("found").isNotNull())


def run_order_line_stream(spark: SparkSession, orders_path: str, items_path: str, products: DataFrame, table_path: str,
                          columns: list[str], checkpoint: str, *, max_files_per_trigger: int | None = None,
                          available_now: bool = True, processing_time: str | None = None):
    """Add each surviving line, cut to ``columns``, to the table at ``table_path`` as the streams complete it.

    ``columns`` must include ``item_id`` and ``order_id``, by which repeats are recognised.
    """
    table, known_orders = VersionedTable(spark, table_path), VersionedTable(spark, f"{table_path}_orders")
    catalogue = cut_lineage(distinct_by_key(products, "product_id", ["category", "unit_price"]))

    def completed(items: DataFrame, orders: DataFrame, how: str) -> DataFrame:
        return with_orders(items, orders, how).select(*columns, "placed")

    if not table.exists():
        nothing = spark.createDataFrame([], ORDER_ITEMS.schema).join(spark.createDataFrame([], ORDERS.schema), "order_id")
        table.write(with_line_total(nothing.join(catalogue, "product_id")).select(*columns).limit(0))
    schema = table.read().schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= applied_batch(table):
            return
        notes = table.notes()
        old_orders, waiting = notes.get("orders", []), notes.get("waiting", [])
        ids = id_range(batch, "order_id") if notes else ()

        before = earlier_rows(known_orders, old_orders, ORDERS.schema, "order_id", ids)
        left = earlier_rows(table, waiting, schema, "order_id", ids)
        seen = earlier_rows(table, table.parts() if notes else [], schema, "order_id", ids).unionByName(left)
        tasks = tasks_for(batch, before, seen)

        orders = batch.where("not is_line").select(*ORDER_COLUMNS).repartition(tasks, "order_id").dropDuplicates(["order_id"])
        part = known_orders.stage(not_among(orders, before, "order_id"))
        arrived = known_orders.read(ORDERS.schema, parts=[part]).repartition(tasks, "order_id")

        items = batch.where("is_line").select(*ITEM_COLUMNS).repartition(tasks, "order_id").dropDuplicates(["order_id", "item_id"])
        items = with_line_total(not_among(items, seen, "order_id", "item_id").join(catalogue, "product_id"))
        lines = completed(items, before.unionByName(arrived), "left").unionByName(completed(left, arrived, "inner"))
        written = table.stage(lines, partition_by="placed")
        complete, incomplete = ([p] if table.files.exists(f"{table.path}/{p}") else []
                                for p in (f"{written}/placed=true", f"{written}/placed=false"))
        table.switch([*table.parts(), *complete], schema,
                     {"batch": batch_id, "orders": [*old_orders, part], "waiting": [*waiting, *incomplete]})

    orders, items = (file_stream(spark, path, spec.schema, max_files_per_trigger=max_files_per_trigger)
                     for path, spec in ((orders_path, ORDERS), (items_path, ORDER_ITEMS)))
    both = drop_suspicious(items).withColumn("is_line", F.lit(True)).unionByName(
        drop_cancelled(orders).withColumn("is_line", F.lit(False)), allowMissingColumns=True)
    query = start(both.where("order_id is not null"), handle, checkpoint, available_now=available_now, processing_time=processing_time)
    if available_now:
        run_to_end(query)
    return query
