"""JDBC scans and writes.

A whole table is read in parallel key ranges: Spark splits
``[lower_bound, upper_bound)`` of a numeric column into ``num_partitions``
strides, and the first and last strides are open-ended (the first also takes
null keys), so rows outside the bounds are still read exactly once. When
the bounds are not given they are looked up with one ``min``/``max`` query
pushed to the database.
"""

from __future__ import annotations

import os
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession

DATABASE_URL_ENV = "DATABASE_URL"


def to_jdbc(url: str) -> tuple[str, dict[str, str]]:
    """Turn a ``postgresql+driver://user:pass@host:port/db`` URL into a JDBC
    URL plus credentials; JDBC URLs pass through unchanged."""
    if url.startswith("jdbc:"):
        return url, {}
    parsed = urlparse(url)
    scheme = parsed.scheme.split("+", 1)[0]
    if scheme == "postgres":
        scheme = "postgresql"
    host = parsed.hostname or "localhost"
    port = f":{parsed.port}" if parsed.port else ""
    props = {}
    if parsed.username:
        props["user"] = unquote(parsed.username)
    if parsed.password:
        props["password"] = unquote(parsed.password)
    return f"jdbc:{scheme}://{host}{port}{parsed.path}", props


def resolve_url(default: str | None = None) -> str | None:
    """The connection URL: the ``DATABASE_URL`` environment variable wins
    over the configured default."""
    return os.environ.get(DATABASE_URL_ENV) or default


def _bounds(spark: SparkSession, url: str, table: str, column: str,
            properties: dict[str, str]) -> tuple[int, int] | None:
    """Smallest and largest value of ``column``, computed by the database
    (the column name is quoted as an SQL identifier, in the case it has there)."""
    stored = spark.read.format("jdbc").options(url=url, dbtable=table, **properties).load().columns
    column = next((c for c in stored if c.lower() == column.lower()), column)
    row = (spark.read.format("jdbc").options(url=url, **properties)
           .option("query", f'SELECT MIN("{column}") AS lo, MAX("{column}") AS hi FROM {table}')
           .load().collect()[0])
    if row[0] is None:
        return None
    return int(row[0]), int(row[1])


def read_jdbc(spark: SparkSession, url: str, table: str, *, properties: dict[str, str] | None = None,
              partition_column: str | None = None, num_partitions: int | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              fetch_size: int = 10_000) -> DataFrame:
    """Read a whole database table, in parallel key ranges when a numeric
    ``partition_column`` is given."""
    url, creds = to_jdbc(url)
    props = {**creds, **(properties or {})}
    reader = (spark.read.format("jdbc").options(url=url, dbtable=table, **props)
              .option("fetchsize", str(fetch_size)))
    if partition_column and (num_partitions or 0) > 1:
        if lower_bound is None or upper_bound is None:
            found = _bounds(spark, url, table, partition_column, props)
            if found is None:
                return reader.load()
            lower_bound = found[0] if lower_bound is None else lower_bound
            upper_bound = found[1] + 1 if upper_bound is None else upper_bound
        if upper_bound > lower_bound:
            reader = reader.options(partitionColumn=partition_column,
                                    lowerBound=str(lower_bound), upperBound=str(upper_bound),
                                    numPartitions=str(num_partitions))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, *, mode: str = "overwrite",
               properties: dict[str, str] | None = None, batch_size: int = 10_000) -> None:
    """Write ``df`` to a database table; ``overwrite`` replaces its rows.

    Each partition writes through its own connection in batches.
    """
    url, creds = to_jdbc(url)
    (df.write.format("jdbc").mode(mode)
     .options(url=url, dbtable=table, batchsize=str(batch_size), **{**creds, **(properties or {})})
     .save())
