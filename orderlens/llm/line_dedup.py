"""Removing lines that many documents share, against levelled runs of line hashes.

Every batch of documents adds one run: a table of its line hashes, sorted and
bucketed by hash, with the number of documents that hold the line and the
largest ``doc_id`` among them. Before it is written, the batch is anti-joined
with the runs so far, so a line that is already known to be repeated is not
stored again. Once ``fanout`` neighbouring runs of one level exist, they are
compacted into one run of the next level. Buckets join bucket by bucket, so
the stored runs never shuffle.
"""

from __future__ import annotations

import hashlib
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.storage import complete_folders, documents, free_name, new_folder, stored

BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RESULT = ["n_lines", "n_dropped", "kept_text"]


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty one has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without blanks at both ends, A-Z in lower case, other letters as they are."""
    bare = F.btrim(line, F.lit(BLANKS))
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def _merged(runs: DataFrame) -> DataFrame:
    return runs.groupBy("line").agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))


class LineRuns:
    """The runs kept in one folder of shared storage.

    A run is named after the first and last batch it covers. A compacted run
    covers those it was made from, so they are no longer read, and a run whose
    writing was interrupted has no ``_SUCCESS`` file and doesn't count. The
    folder thus needs no further bookkeeping and can be used again later. One
    job may write to it at a time.
    """

    def __init__(self, spark: SparkSession, folder: str, min_docs: int = 3, fanout: int = 4):
        self.spark, self.folder, self.min_docs, self.fanout = spark, folder, min_docs, fanout

    def live(self) -> list[tuple[int, int, int]]:
        """First batch, last batch and buckets of each run that no other covers."""
        runs = [tuple(map(int, re.findall(r"\d+", x))) for x in complete_folders(self.spark, self.folder)]
        return [a for a in runs if not any(b[0] <= a[0] and a[1] <= b[1] and b[:2] != a[:2] for b in runs)]

    def _table(self, first: int, last: int, buckets: int) -> str:
        path = f"{self.folder}/run-{first:06d}-{last:06d}-{buckets}"
        name = f"line_run_{hashlib.sha256(path.encode()).hexdigest()[:24]}"
        self.spark.sql(f"""CREATE TABLE IF NOT EXISTS {name} (line BINARY, n_docs BIGINT, last_doc BIGINT)
            USING parquet CLUSTERED BY (line) SORTED BY (line) INTO {buckets} BUCKETS LOCATION '{path}'""")
        return name

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        # As many buckets as shuffle partitions: the grouped rows lie in their buckets already.
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        rows.select("line", "n_docs", "last_doc").write.insertInto(self._table(first, last, buckets), overwrite=True)

    def _read(self, runs: list[tuple[int, int, int]]) -> list[DataFrame]:
        # The condition always holds. It makes Spark read rows instead of column
        # batches, whose union would not keep equal buckets together although a
        # grouping after it relies on that.
        return [self.spark.table(self._table(*run)).where("n_docs > 0") for run in runs]

    def add(self, docs: DataFrame, min_length: int = 20) -> None:
        """Add the lines of a batch of documents that is not in the runs yet."""
        keys = docs.select("doc_id", F.explode(F.array_distinct(F.transform(lines_of(F.col("text")), line_key)))
                           .alias("key")).where(F.length("key") >= min_length)
        batch = keys.groupBy(F.unhex(F.md5("key")).alias("line")).agg(
            F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))
        for run in self._read(self.live()):
            known = run.where(F.col("n_docs") >= self.min_docs).select("line", F.col("last_doc").alias("later"))
            batch = batch.join(known, (batch["line"] == known["line"]) & (F.col("later") >= batch["last_doc"]), "anti")
        at = 1 + max((last for _, last, _ in self.live()), default=-1)
        self._write(batch, at, at)
        self._compact()

    def _compact(self) -> None:
        runs = self.live()
        tail = runs[-self.fanout:]
        if len(tail) == self.fanout and len({last - first for first, last, _ in tail}) == 1:
            merged = _merged(reduce(DataFrame.unionByName, self._read(tail)))
            self._write(merged, tail[0][0], tail[-1][1])
            self._compact()

    def repeated(self) -> DataFrame:
        """``line`` and ``last_doc`` of all lines that enough documents hold."""
        return _merged(reduce(DataFrame.unionByName, self._read(self.live()))).where(
            F.col("n_docs") >= self.min_docs).select("line", "last_doc")


def in_batches(docs: DataFrame, batches: int) -> list[DataFrame]:
    """``docs`` cut into ranges of ``doc_id`` of about equal size, the highest first, null in the last."""
    shares = [i / batches for i in range(batches - 1, 0, -1)]
    edges = docs.agg(F.percentile_approx("doc_id", shares, 10000)).first()[0] if shares else None
    edges = sorted(set(edges or []), reverse=True)
    key = F.col("doc_id")
    if not edges:
        return [docs]
    return [docs.where(key > edges[0]), *(docs.where((key > low) & (key <= high)) for high, low in zip(edges, edges[1:])),
            docs.where((key <= edges[-1]) | key.isNull())]


def drop_repeated_lines(docs: DataFrame, runs: LineRuns, min_length: int = 20) -> DataFrame:
    """``docs`` without the lines that the runs know from enough documents.

    The lines stay in the document with the largest ``doc_id`` that holds
    them, each time they occur there. Adds ``n_lines`` (before dropping),
    ``n_dropped`` and ``kept_text``; these replace columns of the same names.
    Rows that repeat a ``doc_id`` count as documents of their own and keep or
    lose the same lines; a null ``doc_id`` ranks below all others.
    """
    docs = docs.drop(*RESULT)
    repeated = stored(runs.repeated(), "repeated-lines")
    version = F.xxhash64("text")
    lines = docs.select("doc_id", version.alias("version"), F.posexplode(lines_of(F.col("text"))).alias("at", "text"))
    lines = lines.withColumn("key", line_key(F.col("text"))).where(F.length("key") >= min_length)
    lines = lines.select("doc_id", "version", (F.col("at") + 1).alias("at"), F.unhex(F.md5("key")).alias("line"))
    drops = (lines.join(repeated, "line").where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
             .groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("at")).alias("drops")))

    of, now, gone, lined = (free_name(docs, x) for x in ("of", "version", "drops", "lines"))
    rows = docs.withColumn(now, version).join(
        drops.select(F.struct("doc_id", "version").alias(of), F.col("drops").alias(gone)),
        F.col("doc_id").eqNullSafe(F.col(f"{of}.doc_id")) & (F.col(now) == F.col(f"{of}.version")), "left")
    rows = rows.withColumn(gone, F.coalesce(gone, F.array().cast("array<int>"))).withColumn(lined, lines_of(F.col("text")))
    # The stretches between dropped lines, put together.
    kept = F.flatten(F.zip_with(
        F.concat(F.array(F.lit(0)), gone), F.concat(gone, F.array(F.size(lined) + 1)),
        lambda low, high: F.slice(F.col(lined), low + 1, high - low - 1)))
    return rows.select(*docs.columns, F.size(lined).cast("long").alias("n_lines"),
                       F.size(gone).cast("long").alias("n_dropped"), F.array_join(kept, "\n").alias("kept_text"))


def repeated_lines(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """Each document's lines counted, and the hash of what stays without lines of three documents or more."""
    docs = documents(spark, folder).select("doc_id", "text")
    runs = LineRuns(spark, new_folder(spark, "line-runs"))
    for batch in in_batches(docs, batches):
        runs.add(batch)
    return drop_repeated_lines(docs, runs).select("doc_id", "n_lines", "n_dropped",
                                                  F.sha2("kept_text", 256).alias("kept_sha256"))
