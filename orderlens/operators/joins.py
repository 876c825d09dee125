"""The three many-to-one joins of the order model.

All joins are equi-joins on declared foreign keys and are left to Catalyst:
a side whose size estimate is under ``spark.sql.autoBroadcastJoinThreshold``
is broadcast, anything larger is a sort-merge join whose skewed partitions (a
wholesale customer) adaptive execution splits at run time. Only a small product
catalogue is always broadcast, because customers and orders grow with the data.
Surviving lines join a larger catalogue in slices, so that the lines of a
best-selling product are spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import line_total
from orderlens.operators.dedup import distinct_by_key
from orderlens.operators.filters import drop_cancelled, drop_suspicious
from orderlens.schemas import MAX_PLAUSIBLE_QUANTITY

ITEM_COLUMNS = ["item_id", "order_id", "product_id", "quantity"]
ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "status"]

TASK_BYTES = 4 * 2**20  # of stored order lines; joined and aggregated, a task holds many times as much
LEAST_TASK_BYTES = 2**20
KNOWN_BYTES = 2**50  # a larger estimate means that the size is unknown, as for a database
CATALOGUE_BYTES = 4 * 2**20  # a stored catalogue up to this size is broadcast
SLICE_LINES = 200_000  # of one product


def _stored_bytes(table: DataFrame) -> int:
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _tasks_for(items: DataFrame) -> int | None:
    """How many tasks the joins of ``items`` need, so that none has to hold
    more of a larger table; null when the size isn't known."""
    size = _stored_bytes(items)
    if size >= KNOWN_BYTES:
        return None
    cores = items.sparkSession.sparkContext.defaultParallelism
    return 1 + max(size // TASK_BYTES, min(size // LEAST_TASK_BYTES, cores - 1))


def _dealt(df: DataFrame, keys: list[str], tasks: int | None) -> DataFrame:
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)


def join_catalogue(lines: DataFrame, products: DataFrame, items: DataFrame, how: str = "inner") -> DataFrame:
    """``lines`` with their product, each once in ``products``.

    A catalogue too large to broadcast is joined in tasks by the size of
    ``items``, the stored lines. A product with many of them is joined in slices
    of about ``SLICE_LINES``; there are so few that their list is broadcast.
    """
    if _stored_bytes(products) <= CATALOGUE_BYTES:
        return lines.join(F.broadcast(products), "product_id", how)
    tasks = _tasks_for(items)
    slices = F.ceil(F.col("n") / SLICE_LINES).cast("int")
    sold = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > SLICE_LINES)
    sold = F.broadcast(sold.select("product_id", slices.alias("slices")))
    count = F.coalesce("slices", F.lit(1))
    lines = lines.join(sold, "product_id", "left").withColumn("slice", F.pmod(F.hash("item_id"), count)).drop("slices")
    products = products.join(sold, "product_id", "left").withColumn(
        "slice", F.explode(F.sequence(F.lit(0), count - 1))).drop("slices")
    keys = ["product_id", "slice"]
    return _dealt(lines, keys, tasks).join(_dealt(products, keys, tasks), keys, how).drop("slice")


def join_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each order line with its order's customer, date and status; lines
    without a matching order, and orders without lines, are absent."""
    return items.join(orders, "order_id", "inner").select(
        *ITEM_COLUMNS, "customer_id", "order_date", "status")


def join_products(lines: DataFrame, products: DataFrame,
                  columns: tuple[str, ...] = ("product_name", "category", "unit_price")) -> DataFrame:
    """Order lines with their product's attributes; lines without a
    matching product are absent."""
    return lines.join(products.select("product_id", *columns), "product_id", "inner")


def join_customers(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows with their customer's name and city; rows without a matching
    customer are absent."""
    return df.join(customers.select("customer_id", "customer_name", "city"), "customer_id", "inner")


def with_line_total(lines: DataFrame) -> DataFrame:
    return lines.withColumn("line_total", line_total("quantity", "unit_price"))


def surviving_lines(orders: DataFrame, items: DataFrame, products: DataFrame, *,
                    order_columns: tuple[str, ...] = ("customer_id",),
                    product_columns: tuple[str, ...] = ("category", "unit_price"),
                    max_quantity: int = MAX_PLAUSIBLE_QUANTITY) -> DataFrame:
    """Order lines that count toward revenue, with their line totals.

    A line survives when its order exists with a non-null status other than
    ``cancelled``, its quantity is non-null and at most ``max_quantity``, and
    its product exists. Each table counts exact repeats once. The filters
    run first (inside the scans), and only surviving rows are shuffled. Lines
    are dealt by ``order_id`` once: repeats of a line name the same order, so
    they meet there too, and the join with the orders needs no other shuffle.
    Orders are dealt the same way, and so are the products if there are too many
    to broadcast. The number of tasks follows the size of ``items``, so the
    memory of one doesn't grow with the tables.
    """
    tasks = _tasks_for(items)
    o = _dealt(drop_cancelled(orders).select(*dict.fromkeys(["order_id", *order_columns])), ["order_id"], tasks)
    o = o.dropDuplicates(["order_id"])
    i = _dealt(drop_suspicious(items, max_quantity).select(*ITEM_COLUMNS), ["order_id"], tasks)
    i = i.dropDuplicates(["order_id", "item_id"])
    p = distinct_by_key(products, "product_id", list(dict.fromkeys(("category", "unit_price",
                                                                    *product_columns))))
    return with_line_total(join_catalogue(i.join(o, "order_id", "inner"), p, items))
