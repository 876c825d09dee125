"""Each order's current status, maintained from the change feed as a stream.

The stream is a streaming aggregation: per order, the maximum of
(changed_at, received_at, values). Spark keeps one state row per order in
its state store and emits the orders each micro-batch changed (update
mode); those rows are upserted into the table, rewriting only the hash
buckets of the orders they belong to. There is no watermark, so
no row is dropped for being late, and a late row with an older change time
can never win the maximum. Exact repeats fall out of the maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.changes import latest_changes
from orderlens.schemas import ORDER_UPDATES
from orderlens.sources.sinks import BucketedTable, VersionedTable
from orderlens.streaming.common import applied_batch, file_stream, run_to_end, start, upsert_buckets

CURRENT_STATUS_COLUMNS = ["order_id", "customer_id", "order_date", "status", "changed_at"]
CURRENT_STATUS_SCHEMA = ("order_id bigint, customer_id bigint, order_date date, status string, "
                         "changed_at timestamp")


def current_status_stream(updates: DataFrame) -> DataFrame:
    """Streaming per-order latest change (update output mode)."""
    return latest_changes(updates).select(*CURRENT_STATUS_COLUMNS)


def run_order_status_stream(spark: SparkSession, feed_path: str, table_path: str, checkpoint: str, *,
                            max_files_per_trigger: int | None = None, available_now: bool = True,
                            processing_time: str | None = None):
    """Upsert every order's current status into the table at ``table_path``."""
    table = BucketedTable(spark, table_path, "order_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= applied_batch(table):
            return
        # Written first: the batch is used more than once, and each use would aggregate again.
        changed = VersionedTable(spark, f"{table_path}_batch")
        changed.write(batch)
        upsert_buckets(table, changed.read(), batch_id)

    updates = file_stream(spark, feed_path, ORDER_UPDATES.schema,
                          max_files_per_trigger=max_files_per_trigger)
    query = start(current_status_stream(updates), handle, checkpoint, output_mode="update",
                  available_now=available_now, processing_time=processing_time)
    if available_now:
        run_to_end(query)
        if not table.exists():
            table.write(spark.createDataFrame([], CURRENT_STATUS_SCHEMA), notes={"batch": -1})
    return query
