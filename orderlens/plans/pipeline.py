"""The batch customer-analytics job: extract, transform, validate, load.

Run order:

1. Read the four source tables with their declared schemas.
2. Build the customer summary as one lazy plan and write it once to a
   staging table; that cuts the lineage, so validation and both sinks read
   the finished rows instead of recomputing the joins.
3. Run the five quality checks on the staged rows. A failed check raises
   :class:`~orderlens.operators.checks.ValidationError` naming every failure,
   and neither output is touched.
4. Publish: write both outputs aside, note the run as pending, switch the
   analytics table and the CSV file to them, and note the run as committed.

A publish that fails between the two switches is finished before the error
goes on, and one whose process died is finished by the next reader
(:func:`read_outputs`) or run. So both outputs always hold the same run.
:func:`refresh_customer_summary` publishes in the same way.
"""

from __future__ import annotations

import argparse
import json
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.aggregates import customer_summary
from orderlens.operators.changes import customers_of_changes
from orderlens.operators.checks import SUMMARY_CHECKS, validate
from orderlens.operators.joins import surviving_lines
from orderlens.plans.jobs import merge_order_status, run_together, store_table, summary_of
from orderlens.schemas import ORDERS, SUMMARY_SCHEMA
from orderlens.session import JDBC_URL_CONF, build_session, cut_lineage, new_run_id, output_path
from orderlens.sources.jdbc import DATABASE_URL_ENV, resolve_url
from orderlens.sources.sinks import (
    Files,
    VersionedTable,
    read_back_table,
    read_csv_file,
    stage_csv_file,
    table_location,
    write_table,
)
from orderlens.sources.tables import JdbcSource, extract, is_database

DEFAULT_TABLE = "customer_analytics"


@dataclass(frozen=True)
class Targets:
    """Where a run publishes: the analytics table and the CSV file."""

    table: str
    csv_path: str
    url: str | None = None
    properties: tuple[tuple[str, str], ...] = ()
    path: str | None = None

    @property
    def props(self) -> dict[str, str]:
        return dict(self.properties)


def default_targets(spark: SparkSession, table: str = DEFAULT_TABLE, csv_path: str | None = None,
                    url: str | None = None) -> Targets:
    """Targets from arguments, session configuration and the environment."""
    url = url or resolve_url(spark.conf.get(JDBC_URL_CONF, None))
    return Targets(table=table, url=url,
                   csv_path=csv_path or output_path(spark, "output", f"{DEFAULT_TABLE}.csv"),
                   path=None if url else table_location(spark, table))


class PublishLog:
    """What has been published to one pair of targets, and what is under way."""

    def __init__(self, spark: SparkSession, targets: Targets):
        self.root = f"{targets.path}_publish" if targets.path else output_path(spark, "_publish", targets.table)
        self.files = Files(spark, self.root)

    def staged(self, run_id: str) -> str:
        return f"{self.root}/staged/{run_id}"

    def read(self) -> dict:
        """``pending`` and ``committed`` runs, each None or a dict."""
        text = self.files.read_text(f"{self.root}/RUNS")
        return json.loads(text) if text else {"pending": None, "committed": None}

    def write(self, **runs: dict | None) -> None:
        self.files.write_text(f"{self.root}/RUNS", json.dumps(self.read() | runs))


def _switch(spark: SparkSession, targets: Targets, run: dict, stop_between: bool = False) -> None:
    """Make both outputs those of ``run``. May be done again after a stop anywhere in it."""
    log = PublishLog(spark, targets)
    if targets.path:
        VersionedTable(spark, targets.path).switch([run["part"]], SUMMARY_SCHEMA, {"orders": run["orders"]})
    else:
        rows = spark.read.schema(SUMMARY_SCHEMA).parquet(f"{log.staged(run['run'])}/rows")
        write_table(rows, targets.table, url=targets.url, properties=targets.props)
    if stop_between:
        raise RuntimeError("stopped between the two outputs")
    if log.files.exists(run["csv"]):
        log.files.replace(run["csv"], targets.csv_path)
    log.write(pending=None, committed=run)


def recover(spark: SparkSession, targets: Targets) -> str | None:
    """Finish a publish that stopped half way; returns the run it finished."""
    run = PublishLog(spark, targets).read()["pending"]
    if run:
        _switch(spark, targets, run)
    return run and run["run"]


def publish(spark: SparkSession, summary: DataFrame, targets: Targets, *, checks=(), orders: str | None = None,
            stop_between: bool = False) -> dict[str, bool]:
    """Check ``summary`` and make it the contents of both outputs.

    ``orders`` names the version of the store's orders that it was built from,
    none for the source's own.
    """
    recover(spark, targets)
    log, run_id = PublishLog(spark, targets), new_run_id()
    staging = log.staged(run_id)
    try:
        summary.write.parquet(f"{staging}/rows")
        staged = spark.read.schema(SUMMARY_SCHEMA).parquet(f"{staging}/rows")
        report = validate(staged, checks) if checks else {}
        part, csv = run_together([
            lambda: VersionedTable(spark, targets.path).stage(staged) if targets.path else None,
            lambda: stage_csv_file(staged, f"{staging}/csv", ["customer_id"])])
        run = {"run": run_id, "part": part, "csv": csv, "orders": orders}
        log.write(pending=run)
        try:
            _switch(spark, targets, run, stop_between)
        except Exception:
            recover(spark, targets)
            raise
        return report
    finally:
        if (log.read()["pending"] or {}).get("run") != run_id:
            log.files.delete(staging)


def build_summary(spark: SparkSession, source) -> DataFrame:
    """Extract the four tables with their declared schemas and build the
    customer summary as one lazy plan."""
    t = extract(spark, source)
    lines = surviving_lines(t["customer_orders"], t["order_items"], t["products"])
    return customer_summary(lines, t["customers"])


def run_pipeline(spark: SparkSession, source, targets: Targets | None = None, *,
                 stop_between: bool = False) -> dict[str, bool]:
    """Run the whole job; returns ``{check_name: passed}``."""
    return publish(spark, build_summary(spark, source), targets or default_targets(spark),
                   checks=SUMMARY_CHECKS, stop_between=stop_between)


def refresh_customer_summary(spark: SparkSession, source, targets: Targets) -> DataFrame:
    """Bring the published summary up to date with the change feed.

    The feed is merged into the store's orders. Customers who owned an order
    that differs from the version the summary was built from, or own one now,
    are computed anew over their current orders; those without a surviving
    line disappear and all other rows stay. The result equals a full rebuild,
    however many deliveries came in between. Without a published summary, that
    of the source's own orders is published first.
    """
    merge_order_status(spark, source)
    recover(spark, targets)
    log, orders, tables = PublishLog(spark, targets), store_table(spark, source, "customer_orders"), extract(spark, source)
    if not (VersionedTable(spark, targets.path).exists() if targets.path else log.read()["committed"]):
        publish(spark, build_summary(spark, source), targets)
    known = (VersionedTable(spark, targets.path).notes() if targets.path else log.read()["committed"]).get("orders")
    current = orders.read().select(*ORDERS.columns)
    before = orders.read(parts=[known]).select(*ORDERS.columns) if known else tables["customer_orders"]
    affected = cut_lineage(customers_of_changes(before, current))
    published = read_back_table(spark, targets.table, SUMMARY_SCHEMA, url=targets.url,
                                properties=targets.props, path=targets.path)
    kept = published.join(affected, "customer_id", "left_anti")
    publish(spark, kept.unionByName(summary_of(affected, current, tables)), targets, orders=orders.version())
    return read_outputs(spark, targets)[0]


def read_outputs(spark: SparkSession, targets: Targets) -> tuple[DataFrame, DataFrame]:
    """The analytics table and the parsed CSV file, with the summary types,
    after finishing a publish that stopped half way."""
    recover(spark, targets)
    table = read_back_table(spark, targets.table, SUMMARY_SCHEMA, url=targets.url,
                            properties=targets.props, path=targets.path)
    return table, read_csv_file(spark, targets.csv_path, SUMMARY_SCHEMA)


def compare_outputs(table: DataFrame, csv: DataFrame) -> DataFrame:
    """One row per customer in either output: ``in_table``, ``in_csv`` and
    ``identical`` (all seven columns equal, nulls equal to nulls; an empty
    name or city in the CSV reads back as null)."""
    from pyspark.sql import functions as F

    def tagged(df: DataFrame, tag: str) -> DataFrame:
        return df.select("customer_id", F.struct(*[F.col(c) for c in df.columns]).alias(tag))

    both = tagged(table, "t").join(tagged(csv, "c"), "customer_id", "full_outer")
    blank_to_null = F.struct(*[
        (F.when(F.col(f"t.{c}") == F.lit(""), F.lit(None)).otherwise(F.col(f"t.{c}")).alias(c)
         if c in ("customer_name", "city") else F.col(f"t.{c}").alias(c))
        for c in SUMMARY_SCHEMA.fieldNames()])
    return both.select("customer_id", F.col("t").isNotNull().alias("in_table"),
                       F.col("c").isNotNull().alias("in_csv"),
                       F.coalesce(blank_to_null.eqNullSafe(F.col("c")) & F.col("t").isNotNull()
                                  & F.col("c").isNotNull(), F.lit(False)).alias("identical"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Build, check and publish the customer analytics.")
    parser.add_argument("--source", default=os.environ.get(DATABASE_URL_ENV),
                        help="folder of Parquet tables, or URL of the source database (default: DATABASE_URL)")
    parser.add_argument("--orders-table", default="orders", help="name of the orders table in a source database")
    parser.add_argument("--table", default=DEFAULT_TABLE, help="analytics table to overwrite")
    parser.add_argument("--csv", default=None, help="CSV file to overwrite")
    parser.add_argument("--url", default=None,
                        help="database for the analytics table (DATABASE_URL overrides the configured one)")
    args = parser.parse_args(argv)
    if not args.source:
        parser.error(f"give --source or set {DATABASE_URL_ENV}")
    spark = build_session()
    source = args.source
    if is_database(source):
        source = JdbcSource(source, table_names={"customer_orders": args.orders_table})
    report = run_pipeline(spark, source, default_targets(spark, args.table, args.csv, args.url))
    for name, passed in report.items():
        print(f"{name}: {'passed' if passed else 'FAILED'}")


if __name__ == "__main__":
    main()
