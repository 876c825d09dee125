"""Reading the source tables with their declared schemas.

A *source* is either a folder of Parquet tables (``<root>/<name>.parquet``)
or a JDBC database. Reads are lazy: only the file footers are touched here,
and Catalyst later prunes columns and pushes filters into the scans.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from orderlens.schemas import ALL_TABLES, SOURCE_TABLES, TableSpec
from orderlens.sources.jdbc import read_jdbc


class SourceError(ValueError):
    """A source table is missing or a column does not fit its declared type."""


# Widening casts that never lose information; anything else is a type error.
_SAFE_WIDENING = {
    (T.IntegerType, T.LongType), (T.ShortType, T.LongType), (T.ByteType, T.LongType),
    (T.ShortType, T.IntegerType), (T.ByteType, T.IntegerType),
}


def _fits(actual: T.DataType, declared: T.DataType) -> bool:
    if actual == declared:
        return True
    if isinstance(actual, T.TimestampNTZType) and isinstance(declared, T.TimestampType):
        return True
    if isinstance(actual, T.DecimalType) and isinstance(declared, T.DecimalType):
        return (actual.scale == declared.scale) and actual.precision <= declared.precision
    if isinstance(actual, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)) and \
            isinstance(declared, T.DecimalType):
        return False
    return (type(actual), type(declared)) in _SAFE_WIDENING


def conform_to_spec(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns in order, cast to their declared types.

    Raises :class:`SourceError` naming the table and column when a declared
    column is absent or its stored type cannot be read as the declared one.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in spec.schema.fields:
        if f.name not in stored:
            raise SourceError(f"table {spec.name}: column {f.name} is missing")
        if not _fits(stored[f.name], f.dataType):
            raise SourceError(
                f"table {spec.name}: column {f.name} is {stored[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}")
        c = F.col(f.name)
        cols.append(c if stored[f.name] == f.dataType else c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


# Stored schemas already read, by (path, modification time): planning a
# scan of an unchanged table needs no second footer read.
_STORED_SCHEMAS: dict[tuple[str, int], T.StructType] = {}


def _modification_time(spark: SparkSession, path: str) -> int | None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    return int(fs.getFileStatus(hpath).getModificationTime())


@dataclass(frozen=True)
class ParquetSource:
    """A folder holding one Parquet table per name."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def read_raw(self, spark: SparkSession, name: str) -> DataFrame:
        path = self.path(name)
        stamp = _modification_time(spark, path)
        if stamp is None:
            raise SourceError(f"table {name} is missing at {path}")
        known = _STORED_SCHEMAS.get((path, stamp))
        if known is not None:
            return spark.read.schema(known).parquet(path)
        try:
            df = spark.read.parquet(path)
        except AnalysisException as exc:
            raise SourceError(f"table {name} cannot be read at {path}") from exc
        _STORED_SCHEMAS[(path, stamp)] = df.schema
        return df


@dataclass(frozen=True)
class JdbcSource:
    """A relational database reached through Spark's JDBC data source.

    ``url`` is a JDBC URL or one like ``postgresql+driver://user:secret@host/db``.
    ``table_names`` gives the database's name of a table where it differs, such
    as ``{"customer_orders": "orders"}``. Every table is read in ranges of its
    primary key, as many as the cluster has cores unless ``num_partitions`` says
    otherwise.
    """

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    table_names: dict[str, str] = field(default_factory=dict)
    num_partitions: int | None = None

    def read_raw(self, spark: SparkSession, name: str) -> DataFrame:
        try:
            return read_jdbc(spark, self.url, self.table_names.get(name, name), properties=self.properties,
                             partition_column=ALL_TABLES[name].key,
                             num_partitions=self.num_partitions or spark.sparkContext.defaultParallelism)
        except Exception as exc:  # the JDBC source raises driver-specific errors
            raise SourceError(f"table {name} cannot be read from the database: {exc}") from exc


def is_database(source: str) -> bool:
    """Whether a source's name is the URL of a database and not a folder."""
    scheme = source.split("://")[0].split("+")[0]
    return source.startswith("jdbc:") or "://" in source and scheme in ("postgresql", "postgres", "mysql", "mariadb")


def as_source(source: str | ParquetSource | JdbcSource) -> ParquetSource | JdbcSource:
    if isinstance(source, (ParquetSource, JdbcSource)):
        return source
    return JdbcSource(source) if is_database(source) else ParquetSource(source)


def read_table(spark: SparkSession, source, name: str) -> DataFrame:
    """Read one table by name with its declared schema."""
    spec = ALL_TABLES[name]
    return conform_to_spec(as_source(source).read_raw(spark, name), spec)


def extract(spark: SparkSession, source, names=tuple(SOURCE_TABLES)) -> dict[str, DataFrame]:
    """The table bundle: each named source table, read with its declared schema."""
    return {name: read_table(spark, source, name) for name in names}


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One ``(table_name, row_count)`` row per table, rows counted as stored.

    Each count is a separate global aggregate; on Parquet it is answered
    from row-group metadata without decoding column data.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
