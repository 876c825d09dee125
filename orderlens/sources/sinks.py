"""Table and CSV sinks.

*Table sink.* A summary table lives either in a database reached over
JDBC or, without a database, as a Parquet table in the output folder. Both
writes replace the previous contents, so a rerun is idempotent.

*CSV sink.* The CSV is one file sorted by a key. One executor task sorts and
writes it aside (an output too large for that can be a folder of sorted
parts instead), and the finished file replaces the old one in a single step.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderlens.session import new_run_id, output_path
from orderlens.sources.jdbc import read_jdbc, write_jdbc

# CSV dialect: comma separated, NULL as an empty field, fields holding a
# comma, quote or line break quoted with inner quotes doubled, and
# surrounding spaces kept.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}


BUCKETS_CONF = "spark.orderlens.table.buckets"
DEFAULT_BUCKETS = 16


def table_location(spark: SparkSession, table: str) -> str:
    """Folder of a Parquet table in the output folder."""
    return output_path(spark, "tables", table)


class VersionedTable:
    """A Parquet table whose contents change atomically.

    The table is a set of part folders. A small ``_CURRENT`` file, replaced
    in one step once new parts are complete, lists the parts readers see.
    :meth:`write` replaces the contents with one new part; :meth:`append`
    adds a part and keeps the others, so an append costs only the new rows.
    A job that stops while writing leaves the previous contents in place,
    and a job may read the table and write its next contents in one plan.
    ``_CURRENT`` also carries the schema and free-form ``notes`` (for
    example, which change batches the contents already include).
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.files = Files(spark, self.path)

    def _pointer(self) -> dict:
        text = self.files.read_text(f"{self.path}/_CURRENT")
        return json.loads(text) if text else {}

    def parts(self) -> list[str]:
        return self._pointer().get("parts", [])

    def version(self) -> str | None:
        parts = self.parts()
        return parts[-1] if parts else None

    def notes(self) -> dict:
        return self._pointer().get("notes", {})

    def exists(self) -> bool:
        return bool(self.parts())

    def read(self, schema: T.StructType | None = None, parts: list[str] | None = None) -> DataFrame:
        """The current contents, or the given parts of this or an earlier
        version; with no ``schema`` given, the one they were written with (so
        no footer has to be read to plan the scan)."""
        pointer = self._pointer()
        parts = parts or pointer.get("parts", [])
        if not parts:
            raise FileNotFoundError(f"table at {self.path} has no version yet")
        if schema is None and pointer.get("schema"):
            schema = T.StructType.fromJson(json.loads(pointer["schema"]))
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(*[f"{self.path}/{p}" for p in parts])

    def switch(self, parts: list[str], schema: T.StructType, notes: dict | None = None) -> None:
        """Make ``parts``, which are complete, the contents."""
        pointer = json.dumps({"parts": parts, "notes": notes or {}, "schema": schema.json()})
        self.files.write_text(f"{self.path}/_CURRENT", pointer)

    def stage(self, df: DataFrame, partition_by: str | None = None) -> str:
        """Write ``df`` as a part that readers don't see before :meth:`switch`."""
        part = f"v-{int(time.time() * 1000):013d}-{new_run_id()}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(f"{self.path}/{part}")
        return part

    def write(self, df: DataFrame, notes: dict | None = None, partition_by: str | None = None) -> str:
        """Replace the contents with the rows of ``df``, optionally in folders
        by the value of ``partition_by`` (reads filtering on it skip the
        other folders)."""
        part = self.stage(df, partition_by)
        self.switch([part], df.schema, notes)
        return part

    def append(self, df: DataFrame, notes: dict | None = None) -> str:
        """Add the rows of ``df`` to the contents."""
        part = self.stage(df)
        self.switch([*self.parts(), part], df.schema, notes)
        return part

    def follow(self, source: VersionedTable, rows: Callable[[DataFrame], DataFrame]) -> None:
        """Add what ``rows`` makes of the parts of ``source`` not taken in yet.

        The parts taken in are noted in the same switch that adds their rows,
        so a stop in between neither loses nor repeats any.
        """
        notes, parts = self.notes(), source.parts()
        new = [p for p in parts if p not in notes.get("followed", [])]
        if new:
            self.append(rows(source.read(parts=new)), {**notes, "followed": parts})


class BucketedTable:
    """A Parquet table split into hash buckets of one key column, whose
    buckets are replaced atomically.

    Rows live in bucket folders of write parts; ``_CURRENT`` maps every
    bucket to the folder holding its rows. :meth:`replace` rewrites only the
    buckets given, so refreshing a few keys costs the rows of their buckets,
    not the whole table. Readers see whole versions only.
    """

    BUCKET = "_bucket"

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int | None = None):
        """``buckets`` applies to a new table; an existing table keeps the
        count it was created with. The default comes from
        ``spark.orderlens.table.buckets`` (16); raise it on a large cluster
        so one refresh rewrites a smaller share of the table."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.files = Files(spark, self.path)
        stored = self._pointer().get("buckets")
        self.buckets = int(stored or buckets or spark.conf.get(BUCKETS_CONF, str(DEFAULT_BUCKETS)))

    def bucket_of(self, column: str | None = None):
        from pyspark.sql import functions as F

        return F.pmod(F.xxhash64(F.col(column or self.key)), F.lit(self.buckets)).cast("int")

    def _pointer(self) -> dict:
        text = self.files.read_text(f"{self.path}/_CURRENT")
        return json.loads(text) if text else {}

    def exists(self) -> bool:
        return "folders" in self._pointer()

    def notes(self) -> dict:
        return self._pointer().get("notes", {})

    def read(self, schema: T.StructType | None = None, buckets=None) -> DataFrame:
        """All rows, or those of ``buckets`` only."""
        pointer = self._pointer()
        if "folders" not in pointer:
            raise FileNotFoundError(f"table at {self.path} has no version yet")
        schema = schema or T.StructType.fromJson(json.loads(pointer["schema"]))
        folders = pointer["folders"]
        chosen = [f for b, f in folders.items() if buckets is None or int(b) in set(buckets)]
        if not chosen:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{f}" for f in chosen])

    def _write_part(self, df: DataFrame) -> dict[str, str]:
        part = f"v-{int(time.time() * 1000):013d}-{new_run_id()}"
        # Dealt by bucket, and adaptive execution splits buckets that are large.
        (df.withColumn(self.BUCKET, self.bucket_of()).hint("rebalance", self.BUCKET)
         .write.mode("errorifexists").partitionBy(self.BUCKET).parquet(f"{self.path}/{part}"))
        written = {}
        for status in self.files.fs.listStatus(self.files.path(f"{self.path}/{part}")):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(f"{self.BUCKET}="):
                written[name.split("=", 1)[1]] = f"{part}/{name}"
        return written

    def _commit(self, folders: dict[str, str], schema: T.StructType, notes: dict | None) -> None:
        self.files.write_text(f"{self.path}/_CURRENT", json.dumps(
            {"folders": folders, "notes": notes or {}, "schema": schema.json(), "key": self.key, "buckets": self.buckets}))

    def note(self, notes: dict) -> None:
        """Replace the notes and keep the contents."""
        self.files.write_text(f"{self.path}/_CURRENT", json.dumps({**self._pointer(), "notes": notes}))

    def write(self, df: DataFrame, notes: dict | None = None) -> None:
        """Replace every bucket with the rows of ``df``."""
        self._commit(self._write_part(df), df.schema, notes)

    def replace(self, df: DataFrame, buckets, notes: dict | None = None) -> None:
        """Replace the rows of ``buckets`` with ``df``, which must hold every
        row those buckets keep (and no row of another bucket)."""
        written = self._write_part(df)
        folders = {b: f for b, f in self._pointer().get("folders", {}).items()
                   if int(b) not in set(buckets)}
        folders.update(written)
        self._commit(folders, df.schema, notes)


def write_table(df: DataFrame, table: str, *, url: str | None = None,
                properties: dict[str, str] | None = None, path: str | None = None,
                notes: dict | None = None) -> None:
    """Replace the contents of ``table`` with the rows of ``df``.

    With a JDBC ``url`` the rows go to that database table; otherwise to a
    versioned Parquet table at ``path`` (default: the output folder).
    """
    if url:
        write_jdbc(df, url, table, mode="overwrite", properties=properties)
    else:
        VersionedTable(df.sparkSession, path or table_location(df.sparkSession, table)).write(df, notes)


def read_back_table(spark: SparkSession, table: str, schema: T.StructType, *,
                    url: str | None = None, properties: dict[str, str] | None = None,
                    path: str | None = None) -> DataFrame:
    """Read a table written by :func:`write_table` with its declared types."""
    from pyspark.sql import functions as F

    if url:
        df = read_jdbc(spark, url, table, properties=properties)
        lower = {c.lower(): c for c in df.columns}
        return df.select(*[F.col(lower[f.name.lower()]).cast(f.dataType).alias(f.name)
                           for f in schema.fields])
    return VersionedTable(spark, path or table_location(spark, table)).read(schema)


class Files:
    """Hadoop file-system access for small metadata operations.

    On a local file system it works below Hadoop's checksum files, which
    could not be replaced in one step with the files they belong to.
    """

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self.jvm, self.gateway = jvm, spark.sparkContext._gateway
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(self.conf)
        self.local = self.fs.getScheme() == "file"
        if self.local:
            self.fs = self.fs.getRawFileSystem()

    def path(self, p: str):
        return self.jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return self.fs.exists(self.path(p))

    def delete(self, p: str, recursive: bool = True) -> None:
        self.fs.delete(self.path(p), recursive)

    def replace(self, src: str, dst: str) -> None:
        """Move the file ``src`` to ``dst`` in one step, over a file that is there."""
        self.fs.mkdirs(self.path(dst).getParent())
        if self.local:  # where renaming replaces
            if not self.fs.rename(self.path(src), self.path(dst)):
                raise OSError(f"could not move {src} to {dst}")
            return
        rename = getattr(self.jvm.org.apache.hadoop.fs, "Options$Rename")
        options = self.gateway.new_array(rename, 1)
        options[0] = rename.OVERWRITE
        context = self.jvm.org.apache.hadoop.fs.FileContext.getFileContext(self.fs.getUri(), self.conf)
        context.rename(self.path(src), self.path(dst), options)

    def write_text(self, p: str, text: str) -> None:
        """Write or replace a small file; readers see the old text or the new one."""
        staged = f"{p}.{new_run_id()}"
        out = self.fs.create(self.path(staged), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        self.replace(staged, p)

    def read_text(self, p: str) -> str | None:
        if not self.exists(p):
            return None
        stream = self.fs.open(self.path(p))
        try:
            reader = self.jvm.java.io.BufferedReader(self.jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def part_files(self, folder: str) -> list[str]:
        statuses = self.fs.listStatus(self.path(folder))
        return sorted(x.getPath().toString() for x in statuses if x.getPath().getName().startswith("part-"))


def stage_csv_file(df: DataFrame, folder: str, sort_by: list[str]) -> str:
    """Write ``df`` as one sorted CSV file with a header into the new ``folder``; returns its path."""
    (df.repartition(1).sortWithinPartitions(*sort_by).write.options(**CSV_OPTIONS).option("header", "true").csv(folder))
    return Files(df.sparkSession, folder).part_files(folder)[0]


def write_csv_file(df: DataFrame, path: str, *, sort_by: list[str], single_file: bool = True) -> None:
    """Write ``df`` as one UTF-8 CSV file with a header, sorted by ``sort_by``,
    replacing any earlier file at ``path``.

    With ``single_file=False`` the output is a folder of sorted parts, each
    with a header, written fully in parallel (for outputs too large for one
    file); part names follow the sort order.
    """
    if not single_file:
        df.orderBy(*sort_by).write.mode("overwrite").options(**CSV_OPTIONS).option("header", "true").csv(path)
        return
    files, staging = Files(df.sparkSession, path), f"{path}.parts-{new_run_id()}"
    try:
        files.replace(stage_csv_file(df, staging, sort_by), path)
    finally:
        files.delete(staging)


def read_csv_file(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parse a file written by :func:`write_csv_file` with ``schema``."""
    return (spark.read.schema(schema).options(**CSV_OPTIONS)
            .option("header", "true").option("multiLine", "true").option("mode", "FAILFAST")
            .csv(path))
