"""Continuous loading of sign-up rows, with the batch load's rules.

Intake rows stream in load order. Each micro-batch is conformed and decided
against every email taken so far: the customers as they stood before the
first row plus all rows accepted in earlier batches. Keys continue after the
largest key so far, so they follow load order whatever the batch split. Each
batch appends its outcomes to the results table, which commits it. The
customers table and the table of rejected rows follow the results, also after
a stop in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.intake import as_customers, as_rejected, conform_intake, load_intake, max_customer_id
from orderlens.schemas import CUSTOMER_INTAKE, INTAKE_RESULTS
from orderlens.sources.sinks import VersionedTable
from orderlens.streaming.common import applied_batch, file_stream, run_to_end, start


def run_intake_stream(spark: SparkSession, intake_path: str, customers: DataFrame, results_path: str,
                      customers_path: str, checkpoint: str, *, max_files_per_trigger: int | None = None,
                      available_now: bool = True, processing_time: str | None = None):
    """Load intake rows as they arrive; ``customers`` is the table before the
    first row. Rejected rows go to ``<results_path>_rejected``."""
    results = VersionedTable(spark, results_path)
    loaded = VersionedTable(spark, customers_path)
    rejected = VersionedTable(spark, f"{results_path}_rejected")
    if not loaded.exists():
        loaded.write(customers)

    def follow() -> None:
        if results.exists():
            loaded.follow(results, as_customers)
            rejected.follow(results, as_rejected)

    def handle(batch: DataFrame, batch_id: int) -> None:
        follow()
        if batch_id > applied_batch(results):
            taken = loaded.read().select("email")
            top = results.notes().get("max_customer_id")
            top = max_customer_id(customers) if top is None else top
            part = results.stage(load_intake(conform_intake(batch), taken, top + 1))
            new_top = results.read(INTAKE_RESULTS, parts=[part]).agg(F.max("customer_id")).first()[0]
            results.switch([*results.parts(), part], INTAKE_RESULTS,
                           {"batch": batch_id, "max_customer_id": max(top, new_top or 0)})
            follow()

    intake = file_stream(spark, intake_path, CUSTOMER_INTAKE.schema,
                         max_files_per_trigger=max_files_per_trigger)
    query = start(intake, handle, checkpoint, available_now=available_now,
                  processing_time=processing_time)
    if available_now:
        run_to_end(query)
        follow()
    return query


def read_results(spark: SparkSession, results_path: str) -> DataFrame:
    table = VersionedTable(spark, results_path)
    return table.read() if table.exists() else spark.createDataFrame([], INTAKE_RESULTS)
