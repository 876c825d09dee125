"""Named analytics over a source of the four order tables.

Every function takes a session and a source (a folder of Parquet tables,
or a JDBC URL) and returns a lazy DataFrame; nothing runs until the caller
acts on it. They are the public entry points a scheduler or notebook calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import aggregates as agg
from orderlens.operators import audits, changes, checks, intake, joins, journal, profiles, sketches, trends
from orderlens.operators import customers as behaviour
from orderlens.operators.dedup import distinct_rows
from orderlens.operators.filters import drop_cancelled, drop_suspicious
from orderlens.plans import jobs, pipeline
from orderlens.schemas import CUSTOMER_INTAKE, SOURCE_TABLES, SUMMARY_SCHEMA
from orderlens.sources.sinks import (
    BucketedTable,
    VersionedTable,
    read_back_table,
    read_csv_file,
    write_csv_file,
    write_table,
)
from orderlens.sources.tables import as_source, extract, read_table, table_row_counts
from orderlens.streaming import intake as stream_intake
from orderlens.streaming import order_lines as stream_order_lines
from orderlens.streaming import order_status as stream_order_status
from orderlens.streaming import summary as stream_summary


def _tables(spark: SparkSession, source, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, source, n) for n in names}


def _lines(spark: SparkSession, source, **kwargs) -> DataFrame:
    t = _tables(spark, source, "customer_orders", "order_items", "products")
    return joins.surviving_lines(t["customer_orders"], t["order_items"], t["products"], **kwargs)


def extract_tables(spark: SparkSession, source) -> DataFrame:
    """Row count of each of the four source tables, read with their
    declared schemas; a missing table or ill-typed column fails the job."""
    return table_row_counts(extract(spark, source))


def line_total(spark: SparkSession, source) -> DataFrame:
    """Each distinct order line with its product's category, unit price and
    line total."""
    t = _tables(spark, source, "order_items", "products")
    items = distinct_rows(t["order_items"])
    products = distinct_rows(t["products"], ["product_id", "category", "unit_price"])
    return joins.with_line_total(joins.join_products(items, products, ("category", "unit_price"))).select(
        "item_id", "order_id", "product_id", "quantity", "category", "unit_price", "line_total")


def filter_cancelled(spark: SparkSession, source) -> DataFrame:
    """Distinct orders that count toward revenue."""
    return drop_cancelled(distinct_rows(read_table(spark, source, "customer_orders")))


def filter_suspicious_quantity(spark: SparkSession, source) -> DataFrame:
    """Distinct order lines with a plausible quantity (at most 100)."""
    return drop_suspicious(distinct_rows(read_table(spark, source, "order_items")))


def join_order_items(spark: SparkSession, source) -> DataFrame:
    """Each distinct order line with its order's customer, date and status."""
    t = _tables(spark, source, "customer_orders", "order_items")
    return joins.join_items(distinct_rows(t["customer_orders"]), distinct_rows(t["order_items"]))


def join_products(spark: SparkSession, source) -> DataFrame:
    """Each distinct order line with its product's name, category and price."""
    t = _tables(spark, source, "order_items", "products")
    return joins.join_products(distinct_rows(t["order_items"]), distinct_rows(t["products"])).select(
        "item_id", "order_id", "product_id", "quantity", "product_name", "category", "unit_price")


def join_customers(spark: SparkSession, source) -> DataFrame:
    """Each distinct order with its customer's name and city."""
    t = _tables(spark, source, "customer_orders", "customers")
    customers = distinct_rows(t["customers"], ["customer_id", "customer_name", "city"])
    return joins.join_customers(distinct_rows(t["customer_orders"]), customers).select(
        "order_id", "customer_id", "order_date", "status", "customer_name", "city")


def total_orders(spark: SparkSession, source) -> DataFrame:
    """Per customer, distinct orders that keep a surviving line."""
    return agg.total_orders(_lines(spark, source))


def total_revenue(spark: SparkSession, source) -> DataFrame:
    """Per customer, the revenue of surviving lines."""
    return agg.total_revenue(_lines(spark, source))


def avg_order_value(spark: SparkSession, source) -> DataFrame:
    """Per customer: distinct orders, revenue and revenue per order."""
    return agg.order_totals(_lines(spark, source)).select(
        "customer_id", "total_orders", "total_revenue", "avg_order_value")


def category_revenue(spark: SparkSession, source) -> DataFrame:
    """Per customer and category, the revenue of surviving lines."""
    return agg.category_revenue(_lines(spark, source))


def top_category(spark: SparkSession, source) -> DataFrame:
    """Per customer, the highest-revenue category and its revenue."""
    return agg.top_category(agg.category_revenue(_lines(spark, source)))


def customer_summary(spark: SparkSession, source) -> DataFrame:
    """The customer analytics table: one row per known customer with a
    surviving line."""
    return agg.customer_summary(_lines(spark, source), read_table(spark, source, "customers"))


def summary_projection(spark: SparkSession, source) -> DataFrame:
    """The projection step of the summary: the per-customer aggregates joined
    to their customer, cut to the seven output columns in order with their
    declared types."""
    t = extract(spark, source)
    lines = joins.surviving_lines(t["customer_orders"], t["order_items"], t["products"])
    joined = joins.join_customers(agg.customer_aggregates(lines), t["customers"].dropDuplicates(["customer_id"]))
    return agg.project_summary(joined)


# --- quality checks on the summary -------------------------------------------------

def _check_report(spark: SparkSession, source, names: tuple[str, ...]) -> DataFrame:
    chosen = tuple(c for c in checks.SUMMARY_CHECKS if c.name in names)
    return checks.check_report(customer_summary(spark, source), chosen)


def check_not_null(spark: SparkSession, source) -> DataFrame:
    """Summary rows with a null customer_id, and with a null customer_name."""
    return _check_report(spark, source, ("customer_id_not_null", "customer_name_not_null"))


def check_revenue_positive(spark: SparkSession, source) -> DataFrame:
    """Summary rows whose total_revenue is null, zero or negative."""
    return _check_report(spark, source, ("total_revenue_positive",))


def check_unique_customer(spark: SparkSession, source) -> DataFrame:
    """Summary rows minus distinct customer ids."""
    return _check_report(spark, source, ("customer_id_unique",))


def check_orders_positive(spark: SparkSession, source) -> DataFrame:
    """Summary rows whose total_orders is null, zero or negative."""
    return _check_report(spark, source, ("total_orders_positive",))


def validation_report(spark: SparkSession, source) -> DataFrame:
    """The five summary checks; raises ``ValidationError`` naming every
    failed check once the report is made."""
    rows = checks.check_report(customer_summary(spark, source)).collect()
    checks.raise_on_failure(rows)
    return spark.createDataFrame(rows, "check_name string, violations bigint, passed boolean")


# --- audits of the source tables ---------------------------------------------------

def audit_not_null(spark: SparkSession, source) -> DataFrame:
    """Nulls in every declared not-null column of the four source tables."""
    return audits.audit_not_null(extract(spark, source))


def audit_primary_key(spark: SparkSession, source) -> DataFrame:
    """Null or repeated primary keys per source table."""
    return audits.audit_primary_key(extract(spark, source))


def audit_unique_email(spark: SparkSession, source) -> DataFrame:
    """Email addresses held by more than one customer."""
    return audits.audit_unique_email(read_table(spark, source, "customers"))


def audit_unique(spark: SparkSession, source) -> DataFrame:
    """Surplus rows in every column declared unique (the customer email)."""
    return audits.audit_unique(extract(spark, source))


def audit_foreign_key(spark: SparkSession, source) -> DataFrame:
    """Dangling references per declared foreign key."""
    return audits.audit_foreign_key(extract(spark, source))


def audit_positive(spark: SparkSession, source) -> DataFrame:
    """Non-positive prices and quantities."""
    return audits.audit_positive(extract(spark, source, ("products", "order_items")),
                                 {n: SOURCE_TABLES[n] for n in ("products", "order_items")})


def audit_status_domain(spark: SparkSession, source) -> DataFrame:
    """Order statuses outside the allowed four, with their counts."""
    return audits.audit_status_domain(read_table(spark, source, "customer_orders"))


def audit_type_bounds(spark: SparkSession, source) -> DataFrame:
    """Text values longer than their declared column length, in the loaded
    tables and the raw sign-up rows."""
    specs = {**SOURCE_TABLES, "customer_intake": CUSTOMER_INTAKE}
    specs = {n: s for n, s in specs.items() if s.max_lengths}
    return audits.audit_type_bounds(extract(spark, source, tuple(specs)), specs)


def source_audit(spark: SparkSession, source) -> DataFrame:
    """The full data-quality report over the four source tables, written
    as a table and read back."""
    return jobs.write_source_audit(spark, source)


def quarantine_bad_rows(spark: SparkSession, source) -> DataFrame:
    """Distinct source rows that break a declared rule, with the rules; the
    clean rows and the quarantined rows are written as tables."""
    return jobs.write_quarantine(spark, source)


def exact_row_dedup(spark: SparkSession, source) -> DataFrame:
    """Write a copy of each table without exact repeats; report the rows,
    distinct rows and removed repeats per table."""
    return jobs.write_deduplicated(spark, source)


def order_status_profile(spark: SparkSession, source) -> DataFrame:
    """Distinct orders per stored status value, with their share."""
    return profiles.status_profile(read_table(spark, source, "customer_orders"))


def excluded_lines(spark: SparkSession, source) -> DataFrame:
    """Order lines the analytics drop, with the reasons."""
    t = _tables(spark, source, "customer_orders", "order_items")
    return profiles.excluded_lines(t["customer_orders"], t["order_items"])


def orders_without_lines(spark: SparkSession, source) -> DataFrame:
    """Non-cancelled orders that keep no surviving line."""
    t = _tables(spark, source, "customer_orders", "order_items", "products")
    return profiles.orders_without_lines(t["customer_orders"], t["order_items"], t["products"])


def revenue_reconciliation(spark: SparkSession, source) -> DataFrame:
    """Surviving revenue against the revenue that reaches the summary."""
    t = extract(spark, source)
    return profiles.revenue_reconciliation(t["customers"], t["products"], t["customer_orders"],
                                           t["order_items"])


def category_monthly_revenue(spark: SparkSession, source) -> DataFrame:
    """Per order month and category: revenue, orders and distinct buyers of
    surviving lines, to follow the category mix over time."""
    return profiles.category_monthly_revenue(_lines(spark, source, order_columns=("customer_id", "order_date")))


def approx_buyers_per_category(spark: SparkSession, source) -> DataFrame:
    """Approximate distinct buyers per category over surviving lines."""
    return sketches.approx_buyers_per_category(_lines(spark, source))


def order_value_quantiles(spark: SparkSession, source) -> DataFrame:
    """Approximate quartiles and 99th percentile of order value."""
    return sketches.order_value_quantiles(_lines(spark, source))


# --- customer behaviour ---------------------------------------------------------------

def _dated_lines(spark: SparkSession, source) -> DataFrame:
    return _lines(spark, source, order_columns=("customer_id", "order_date"))


def stale_customers(spark: SparkSession, source, days: int = 90) -> DataFrame:
    """Customers without a surviving order in the last ``days`` days, to win back."""
    return behaviour.stale_customers(_dated_lines(spark, source), read_table(spark, source, "customer_orders"),
                                     read_table(spark, source, "customers"), days)


def customer_cohort_retention(spark: SparkSession, source) -> DataFrame:
    """Share of each registration month's customers who order in later months."""
    return behaviour.cohort_retention(_dated_lines(spark, source), read_table(spark, source, "customers"))


def customer_rfm_scores(spark: SparkSession, source) -> DataFrame:
    """Buying customers scored on how recently, how often and for how much."""
    return behaviour.rfm_scores(_dated_lines(spark, source), read_table(spark, source, "customers"))


def repeat_purchase_forecast(spark: SparkSession, source, day=None) -> DataFrame:
    """Which customers will buy again in the 90 days after ``day``, and who did."""
    return behaviour.repeat_purchase_forecast(_dated_lines(spark, source), read_table(spark, source, "customer_orders"),
                                              read_table(spark, source, "customers"), day)


def products_bought_together(spark: SparkSession, source) -> DataFrame:
    """Products that sell in the same orders, for bundles and recommendations."""
    return behaviour.products_bought_together(_lines(spark, source))


def time_to_next_order(spark: SparkSession, source) -> DataFrame:
    """After how many days customers order again, to time reminders."""
    return trends.time_to_next_order(_dated_lines(spark, source))


def unusual_revenue_days(spark: SparkSession, source, factor: int = 8) -> DataFrame:
    """Days whose revenue is far from what their weekday usually brings."""
    return trends.unusual_revenue_days(_dated_lines(spark, source), factor)


def purchase_sequences(spark: SparkSession, source, least_share: float = 0.05) -> DataFrame:
    """The usual order in which customers buy from one category after another."""
    return trends.purchase_sequences(_dated_lines(spark, source), least_share)


def shared_category_buyers(spark: SparkSession, source) -> DataFrame:
    """Day by day, customers who bought in both of two categories in the last 30 days."""
    return trends.shared_category_buyers(_dated_lines(spark, source))


# --- sign-up intake ------------------------------------------------------------------

def typed_ingest(spark: SparkSession, source) -> DataFrame:
    """Raw sign-up rows conformed to the customer types, with ``valid``."""
    return intake.conform_intake(read_table(spark, source, "customer_intake"))


def surrogate_keys(spark: SparkSession, source) -> DataFrame:
    """Valid sign-up rows numbered 1..N in load order."""
    return intake.number_valid_rows(typed_ingest(spark, source))


def customer_intake_load(spark: SparkSession, source) -> DataFrame:
    """Load sign-up rows into the store's customers table; returns each
    intake row with its outcome and new key."""
    return jobs.load_customer_intake(spark, source)


def catalogue_load(spark: SparkSession, source) -> DataFrame:
    """Load a supplier's price list into the store's products table; returns
    each part with its new key or its problems."""
    return jobs.load_catalogue(spark, source)


def intake_duplicates_report(spark: SparkSession, source) -> DataFrame:
    """Sign-up rows whose email was taken, with who held it first."""
    return intake.taken_emails_report(typed_ingest(spark, source), read_table(spark, source, "customers"))


# --- the order change feed ---------------------------------------------------------

def order_status_merge(spark: SparkSession, source) -> DataFrame:
    """The store's orders table after merging the change feed in place."""
    return jobs.merge_order_status(spark, source)


def late_order_updates(spark: SparkSession, source) -> DataFrame:
    """Feed rows that arrived more than a day late, and whether a newer
    change of the same order had already arrived."""
    return changes.late_changes(read_table(spark, source, "order_updates"))


def order_status_history(spark: SparkSession, source) -> DataFrame:
    """What each order's status was at any time, and how long it lasted."""
    return changes.status_history(read_table(spark, source, "order_updates"))


def summary_change_set(spark: SparkSession, source) -> DataFrame:
    """Customers whose analytics row changes when the feed is applied.

    Only customers the feed touches can change, so only their rows are
    built, before and after.
    """
    _, before, after = jobs.feed_impact(spark, source)
    return changes.summary_changes(before, after)


def incremental_customer_summary(spark: SparkSession, source) -> DataFrame:
    """The store's analytics table refreshed for the change feed, touching
    only affected customers."""
    return pipeline.refresh_customer_summary(spark, source, _store_targets(spark, source))


def revenue_journal(spark: SparkSession, source) -> DataFrame:
    """The store's journal of signed amounts after booking the change feed."""
    return jobs.book_revenue(spark, source)


def revenue_restatements(spark: SparkSession, source) -> DataFrame:
    """Each day's closing revenue as first known, and as late changes restated it."""
    t = _tables(spark, source, "customer_orders", "order_items", "products", "order_updates")
    return journal.revenue_restatements(t["customer_orders"], t["order_updates"],
                                        journal.order_amounts(t["order_items"], t["products"]))


# --- writing and publishing --------------------------------------------------------

def clean_order_lines(spark: SparkSession, source) -> DataFrame:
    """The surviving order lines written as a fact table, read back."""
    return jobs.write_clean_order_lines(spark, source)


def table_sink(spark: SparkSession, source) -> DataFrame:
    """Overwrite the analytics table with the summary; returns the table."""
    targets = _store_targets(spark, source)
    write_table(customer_summary(spark, source), targets.table, url=targets.url,
                properties=targets.props, path=targets.path)
    return read_back_table(spark, targets.table, SUMMARY_SCHEMA, url=targets.url,
                           properties=targets.props, path=targets.path)


def csv_sink(spark: SparkSession, source) -> DataFrame:
    """Write the summary as one CSV file; returns the file parsed back."""
    path = jobs.store_path(spark, source, "output", "customer_analytics.csv")
    write_csv_file(customer_summary(spark, source), path, sort_by=["customer_id"])
    return read_csv_file(spark, path, SUMMARY_SCHEMA)


def _store_targets(spark: SparkSession, source) -> pipeline.Targets:
    """Publish targets inside this source's store (a JDBC table when a
    database is configured)."""
    base = pipeline.default_targets(
        spark, csv_path=jobs.store_path(spark, source, "output", "customer_analytics.csv"))
    return pipeline.Targets(table=base.table, csv_path=base.csv_path, url=base.url,
                            properties=base.properties,
                            path=None if base.url else jobs.store_path(spark, source, base.table))


def customer_analytics_etl(spark: SparkSession, source) -> DataFrame:
    """Run the whole batch job; returns the rows of the analytics table."""
    targets = _store_targets(spark, source)
    pipeline.run_pipeline(spark, source, targets)
    return pipeline.read_outputs(spark, targets)[0]


def etl_pipeline(spark: SparkSession, source) -> DataFrame:
    """Extract, transform, validate and load: the batch job, returning the
    rows it published."""
    return customer_analytics_etl(spark, source)


def two_sink_consistent_load(spark: SparkSession, source) -> DataFrame:
    """Run the batch job, then compare its two outputs row by row: one row
    per customer in either output with ``in_table``, ``in_csv`` and
    ``identical``."""
    targets = _store_targets(spark, source)
    pipeline.run_pipeline(spark, source, targets)
    return pipeline.compare_outputs(*pipeline.read_outputs(spark, targets))


# --- streams -------------------------------------------------------------------------

def _streamed(spark: SparkSession, source, table: str) -> tuple[str, str]:
    """Folder and checkpoint of a table that a stream keeps. Streams have
    tables of their own, as each table has one writer."""
    return (jobs.store_path(spark, source, "streaming", table),
            jobs.store_path(spark, source, "streaming", "_checkpoints", table))


def streaming_order_status(spark: SparkSession, source) -> DataFrame:
    """Each order's current status, maintained from the feed read as a stream."""
    table, checkpoint = _streamed(spark, source, "order_status")
    stream_order_status.run_order_status_stream(spark, as_source(source).path("order_updates"), table, checkpoint)
    return BucketedTable(spark, table, "order_id").read()


def streaming_order_lines(spark: SparkSession, source) -> DataFrame:
    """The fact table of order lines kept current from orders and lines read as two streams."""
    table, checkpoint = _streamed(spark, source, "order_lines")
    paths = as_source(source)
    stream_order_lines.run_order_line_stream(
        spark, paths.path("customer_orders"), paths.path("order_items"), read_table(spark, source, "products"),
        table, jobs.FACT_COLUMNS, checkpoint)
    return VersionedTable(spark, table).read()


def streaming_customer_summary(spark: SparkSession, source) -> DataFrame:
    """The analytics table kept current from order lines read as a stream."""
    t = extract(spark, source)
    table, checkpoint = _streamed(spark, source, "customer_analytics")
    stream_summary.run_summary_stream(
        spark, as_source(source).path("order_items"), t["customer_orders"], t["products"],
        t["customers"], table, _streamed(spark, source, "customer_sums")[0], checkpoint)
    return BucketedTable(spark, table, "customer_id").read(SUMMARY_SCHEMA)


def streaming_intake_load(spark: SparkSession, source) -> DataFrame:
    """Sign-up rows loaded continuously as they arrive."""
    results, checkpoint = _streamed(spark, source, "customer_intake_results")
    stream_intake.run_intake_stream(
        spark, as_source(source).path("customer_intake"), read_table(spark, source, "customers"),
        results, _streamed(spark, source, "customers")[0], checkpoint)
    return stream_intake.read_results(spark, results)
