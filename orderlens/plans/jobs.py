"""Jobs that write tables: fact table, clean copies, audit report, the
order-status merge, the incremental summary refresh and the intake load.

Each job owns a *store*: a folder of versioned tables under the output
folder, one store per source, so jobs over different sources never mix.
Writes replace a table's version atomically (see
:class:`~orderlens.sources.sinks.VersionedTable`), which makes every job
safe to rerun and to restart after a stop: either the new version is
complete and current, or the old one still is.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import aggregates as agg
from orderlens.operators import audits
from orderlens.operators.catalogue import as_products, as_rejected_products, conform_catalogue, number_products
from orderlens.operators.changes import apply_changes, latest_changes
from orderlens.operators.dedup import distinct_rows
from orderlens.operators.intake import as_customers, as_rejected, conform_intake, load_intake, max_customer_id
from orderlens.operators.joins import surviving_lines
from orderlens.operators.journal import net_bookings, order_amounts, revenue_bookings
from orderlens.schemas import INTAKE_RESULTS, MONEY, ORDERS, SOURCE_TABLES
from orderlens.session import cut_lineage, output_path
from orderlens.sources.sinks import BucketedTable, VersionedTable
from orderlens.sources.tables import extract, read_table

FACT_COLUMNS = ["item_id", "order_id", "customer_id", "order_date", "status", "product_id",
                "category", "quantity", "unit_price", "line_total"]


def store_path(spark: SparkSession, source, *parts: str) -> str:
    """Folder of this source's store (or a table in it)."""
    tag = hashlib.sha1(str(source).encode("utf-8")).hexdigest()[:12]
    return output_path(spark, "stores", tag, *parts)


def store_table(spark: SparkSession, source, name: str) -> VersionedTable:
    return VersionedTable(spark, store_path(spark, source, name))


def run_together(actions) -> list:
    """Run independent Spark actions at once, one thread each, so the
    scheduler overlaps their stages; returns their results in order and
    re-raises the first failure."""
    actions = list(actions)
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        return [f.result() for f in [pool.submit(a) for a in actions]]


def write_clean_order_lines(spark: SparkSession, source) -> DataFrame:
    """Write the surviving order lines, with order and product attributes
    and line totals, as the ``clean_order_lines`` fact table."""
    t = extract(spark, source, ("customer_orders", "order_items", "products"))
    lines = surviving_lines(t["customer_orders"], t["order_items"], t["products"],
                            order_columns=("customer_id", "order_date", "status"))
    table = store_table(spark, source, "clean_order_lines")
    table.write(lines.select(*FACT_COLUMNS))
    return table.read()


def write_deduplicated(spark: SparkSession, source) -> DataFrame:
    """Write a copy of each table without exact repeats; report the counts.

    The report counts the stored rows and the rows of each written copy;
    both counts come from Parquet metadata, so the report costs no second
    pass over the data.
    """
    names = (*SOURCE_TABLES, "order_updates")
    tables = extract(spark, source, names)
    copies = {name: store_table(spark, source, f"{name}_distinct") for name in names}
    run_together(partial(copies[name].write, distinct_rows(df)) for name, df in tables.items())
    counts = run_together([tables[n].count for n in names] + [copies[n].read().count for n in names])
    rows = [(n, counts[i], counts[len(names) + i], counts[i] - counts[len(names) + i])
            for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "table_name string, total_rows bigint, distinct_rows bigint, removed bigint")


def write_quarantine(spark: SparkSession, source) -> DataFrame:
    """Split each source table into clean rows and quarantined rows with the
    rules they break; write both and return the quarantined rows.

    Each table's rows are checked once and written in one job, in two
    folders: ``quarantined=false`` holds the clean rows, ``quarantined=true``
    the rows with their rules (see :func:`read_checked`).
    """
    run_together(
        partial(store_table(spark, source, f"{name}_checked").write,
                df.withColumn("quarantined", F.size("rules") > F.lit(0)), partition_by="quarantined")
        for name, df in audits.flag_rows(extract(spark, source)).items())
    return audits.quarantined_rows({name: read_checked(spark, source, name, quarantined=True)
                                    for name in SOURCE_TABLES})


def read_checked(spark: SparkSession, source, name: str, quarantined: bool) -> DataFrame:
    """The clean (``quarantined=False``) or quarantined rows of one source
    table as last written by :func:`write_quarantine`; clean rows come in
    the table's declared columns, quarantined ones with their ``rules``."""
    rows = store_table(spark, source, f"{name}_checked").read() \
        .where(F.col("quarantined") == F.lit(quarantined)).drop("quarantined")
    return rows if quarantined else rows.select(*SOURCE_TABLES[name].columns)


def write_source_audit(spark: SparkSession, source) -> DataFrame:
    """Write the data-quality report of the source tables as a table."""
    table = store_table(spark, source, "source_audit")
    table.write(audits.source_audit(extract(spark, source)))
    return table.read()


def merge_order_status(spark: SparkSession, source) -> DataFrame:
    """Merge the change feed into the store's orders table in place.

    The table starts as the source snapshot and keeps the change times of its
    rows. Applying the feed is a per-order maximum over them, so every
    delivery counts, an older change never wins, and applying one again, or
    after a stop, gives the same table. Orders that the source has gained since
    the last run are added.
    """
    table = store_table(spark, source, "customer_orders")
    orders = read_table(spark, source, "customer_orders")
    if table.exists():
        known = table.read()
        added = orders.join(known.select("order_id"), "order_id", "left_anti")
        orders = known.unionByName(added, allowMissingColumns=True)
    table.write(apply_changes(orders, read_table(spark, source, "order_updates")))
    return table.read().select(*ORDERS.columns)


def affected_customers(orders: DataFrame, feed: DataFrame) -> DataFrame:
    """Customers whose orders the feed touches: the stored owner and the new
    owner of every changed order. Materialised in the checkpoint folder,
    since every later step filters by it."""
    touched = feed.select("order_id").distinct()
    before = orders.join(touched, "order_id", "left_semi").select("customer_id")
    after = latest_changes(feed).select("customer_id")
    return cut_lineage(before.unionByName(after).where(F.col("customer_id").isNotNull()).distinct())


def current_orders_of(orders: DataFrame, feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Current rows (feed applied) of the orders that ``customers`` own.

    Only those customers' stored orders and the changed orders enter the
    merge, so the work follows the size of the change, not of the table.
    """
    candidates = (orders.join(customers, "customer_id", "left_semi").select("order_id")
                  .unionByName(feed.select("order_id")).distinct())
    merged = apply_changes(orders.join(candidates, "order_id", "left_semi"),
                           feed.join(candidates, "order_id", "left_semi"))
    return merged.join(customers, "customer_id", "left_semi").select(*ORDERS.columns)


def summary_of(customers_subset: DataFrame, orders: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Summary rows of ``customers_subset`` over ``orders`` (which must hold
    all of their orders). Order lines are cut to those orders before anything
    else is done with them."""
    own = orders.join(customers_subset, "customer_id", "left_semi")
    items = tables["order_items"].join(own.select("order_id"), "order_id", "left_semi")
    lines = surviving_lines(own, items, tables["products"])
    return agg.customer_summary(lines, tables["customers"].join(customers_subset, "customer_id", "left_semi"))


def feed_impact(spark: SparkSession, source,
                affected: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(affected, before, after)``: the customers the change feed touches
    and their summary rows before and after it is applied."""
    t = extract(spark, source)
    feed = read_table(spark, source, "order_updates")
    if affected is None:
        affected = affected_customers(t["customer_orders"], feed)
    before = summary_of(affected, t["customer_orders"], t)
    after = summary_of(affected, current_orders_of(t["customer_orders"], feed, affected), t)
    return affected, before, after


def load_customer_intake(spark: SparkSession, source) -> DataFrame:
    """Load raw sign-up rows into the store's customers table.

    The outcomes of a load are appended to ``customer_intake_results`` in one
    step. That commits the load: a row is new when the results lack its
    ``load_seq``, whatever came before it. The customers table (accepted rows
    with their new keys) and ``customer_intake_rejected`` follow the results,
    after a stop as well. Returns every intake row so far with its outcome.
    """
    customers = store_table(spark, source, "customers")
    results = store_table(spark, source, "customer_intake_results")
    rejected = store_table(spark, source, "customer_intake_rejected")
    if not customers.exists():
        customers.write(read_table(spark, source, "customers"))
    if results.exists():
        customers.follow(results, as_customers)
        rejected.follow(results, as_rejected)
    raw = read_table(spark, source, "customer_intake")
    if results.exists():
        raw = raw.join(results.read().select("load_seq"), "load_seq", "left_anti")
    current = customers.read(SOURCE_TABLES["customers"].schema)
    # The largest key so far travels in the results' notes, so only the first
    # load looks for it in the customers.
    top = results.notes().get("max_customer_id")
    top = max_customer_id(current) if top is None else top
    part = results.stage(load_intake(conform_intake(raw), current.select("email"), top + 1))
    batch = results.read(INTAKE_RESULTS, parts=[part])
    rows, new_top = batch.agg(F.count("load_seq"), F.max("customer_id")).first()
    if rows or not results.exists():
        results.switch([*results.parts(), part], INTAKE_RESULTS, {"max_customer_id": max(top, new_top or 0)})
        customers.follow(results, as_customers)
        rejected.follow(results, as_rejected)
    return results.read()


def customer_revenue_table(spark: SparkSession, source) -> BucketedTable:
    """Revenue per customer, kept current from the journal."""
    return BucketedTable(spark, store_path(spark, source, "customer_revenue"), "customer_id")


def book_revenue(spark: SparkSession, source) -> DataFrame:
    """Book what the change feed moves in the store's revenue journal; returns the journal.

    The first run books the opening amounts as well. Later runs look only at
    orders with feed rows not seen before: what their whole history should have
    booked, less what the journal already has, is appended. So deliveries may be
    split, repeated or out of order, and a rerun or a restart after a stop books
    nothing twice. The revenue per customer follows the journal's new parts.
    """
    t = extract(spark, source, ("customer_orders", "order_items", "products"))
    journal, seen = (store_table(spark, source, n) for n in ("revenue_journal", "booked_changes"))
    feed = distinct_rows(read_table(spark, source, "order_updates"))
    new = cut_lineage(feed.subtract(seen.read()) if seen.exists() else feed)
    if not journal.exists():
        journal.write(revenue_bookings(t["customer_orders"], new, order_amounts(t["order_items"], t["products"])))
    elif not new.isEmpty():
        touched = cut_lineage(new.select("order_id").distinct())

        def own(df: DataFrame) -> DataFrame:
            return df.join(touched, "order_id", "left_semi")

        history = own(seen.read()).unionByName(new) if seen.exists() else new
        due = revenue_bookings(own(t["customer_orders"]), history, order_amounts(own(t["order_items"]), t["products"]))
        booked = own(journal.read()).withColumn("amount", (-F.col("amount")).cast(MONEY))
        missing = cut_lineage(net_bookings(due.unionByName(booked)))
        if not missing.isEmpty():
            journal.append(missing)
    if not seen.exists() or not new.isEmpty():
        seen.append(new)
    _follow_journal(customer_revenue_table(spark, source), journal)
    return net_bookings(journal.read())


def _follow_journal(totals: BucketedTable, journal: VersionedTable) -> None:
    """Add the journal's new parts to the revenue of the customers they name."""
    parts, known = journal.parts(), totals.notes().get("followed", [])
    new = [p for p in parts if p not in known]
    if not new:
        return
    sums = journal.read(parts=new).select("customer_id", F.col("amount").alias("revenue"))
    buckets = [r[0] for r in sums.select(totals.bucket_of()).distinct().collect()]  # at most one number per bucket
    if totals.exists():
        sums = sums.unionByName(totals.read(buckets=buckets))
    sums = sums.groupBy("customer_id").agg(F.sum("revenue").cast(MONEY).alias("revenue"))
    if totals.exists():
        totals.replace(sums, buckets, {"followed": parts})
    else:
        totals.write(sums, {"followed": parts})


def load_catalogue(spark: SparkSession, source) -> DataFrame:
    """Load a supplier's price list into the store's products table; returns every part so far with its outcome.

    Outcomes are appended to ``catalogue_results`` in one step, which commits
    the load; parts found there aren't loaded again. The products table and
    ``catalogue_rejected`` follow the results, after a stop as well. The
    results' notes tell how many prices overflowed their declared type.
    """
    products, results, rejected = (store_table(spark, source, n) for n in ("products", "catalogue_results", "catalogue_rejected"))
    if not products.exists():
        products.write(read_table(spark, source, "products"))

    def follow() -> None:
        products.follow(results, as_products)
        rejected.follow(results, as_rejected_products)

    parts = read_table(spark, source, "part")
    if results.exists():
        follow()
        parts = parts.join(results.read().select("p_partkey"), "p_partkey", "left_anti")
    top = products.read().agg(F.coalesce(F.max("product_id"), F.lit(0))).first()[0]
    batch = number_products(conform_catalogue(parts), top + 1)
    staged = results.stage(batch)
    rows, overflows = results.read(batch.schema, parts=[staged]).agg(
        F.count(F.lit(1)), F.count_if(F.array_contains("problems", "price_overflow"))).first()
    if rows or not results.exists():
        notes = {"overflowing_prices": results.notes().get("overflowing_prices", 0) + overflows}
        results.switch([*results.parts(), staged], batch.schema, notes)
        follow()
    return results.read()
