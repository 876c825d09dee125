"""Running bounded or continuous streams into versioned tables.

Micro-batches are applied with ``foreachBatch``. Each table a stream writes
records the last batch id it includes, so a batch replayed after a failure
(Spark replays the last uncommitted batch from its checkpoint) is skipped
instead of applied twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderlens.sources.sinks import BucketedTable, VersionedTable, Files


ROWS_PER_TASK = 500_000  # that a micro-batch's joins leave to one task


def applied_batch(table: VersionedTable | BucketedTable) -> int:
    """Last stream batch id included in ``table``, or -1."""
    return int(table.notes().get("batch", -1)) if table.exists() else -1


def id_range(rows: DataFrame, key: str) -> tuple:
    """The smallest and the largest ``key`` of a micro-batch."""
    return tuple(rows.agg(F.min(key), F.max(key)).first())


def earlier_rows(table: VersionedTable, parts: list[str], schema: T.StructType, key: str, ids: tuple) -> DataFrame:
    """Rows that earlier micro-batches left in ``parts`` of ``table``, with a
    ``key`` in the range ``ids``; files without any are skipped by their statistics."""
    if not parts:
        return table.spark.createDataFrame([], schema).limit(0)  # the limit lets joins with it fall away
    return table.read(schema, parts=parts).where(F.col(key).between(*ids))


def tasks_for(*frames: DataFrame) -> int:
    """How many tasks joins of ``frames`` need, so that the memory of one doesn't grow with them."""
    return 1 + reduce(DataFrame.union, [df.select(F.lit(1)) for df in frames]).count() // ROWS_PER_TASK


def not_among(rows: DataFrame, known: DataFrame, *keys: str) -> DataFrame:
    """``rows`` whose keys, nulls included, aren't in ``known``."""
    known = known.select(*(F.col(k).alias(f"known_{k}") for k in keys))
    return rows.join(known, [F.col(k).eqNullSafe(F.col(f"known_{k}")) for k in keys], "left_anti")


def upsert_buckets(table: BucketedTable, rows: DataFrame, batch_id: int) -> None:
    """Replace the rows of ``table`` that share the table's key with
    ``rows`` and add the others, rewriting only the buckets ``rows`` fall in."""
    key = table.key
    if not table.exists():
        table.write(rows, notes={"batch": batch_id})
        return
    # One number per bucket, at most table.buckets of them.
    buckets = [r[0] for r in rows.select(table.bucket_of().alias("b")).distinct().collect()]
    if not buckets:
        table.note({"batch": batch_id})
        return
    kept = table.read(rows.schema, buckets=buckets).join(rows.select(key), key, "left_anti")
    table.replace(kept.unionByName(rows), buckets, notes={"batch": batch_id})


def start(stream: DataFrame, handler, checkpoint: str, *, output_mode: str = "append",
          available_now: bool = True, processing_time: str | None = None,
          name: str | None = None) -> StreamingQuery:
    """Start ``stream`` with ``handler`` as its ``foreachBatch`` function.

    ``available_now`` processes everything present and stops; otherwise the
    query runs with a ``processing_time`` trigger until stopped.
    """
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def file_stream(spark: SparkSession, path: str, schema, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file source over ``path``: a folder that receives new files,
    or one file (then its folder is watched for files of that name)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = Files(spark, path)
    target = files.path(path)
    if files.fs.exists(target) and files.fs.getFileStatus(target).isFile():
        return reader.option("pathGlobFilter", target.getName()).parquet(target.getParent().toString())
    return reader.parquet(path)
