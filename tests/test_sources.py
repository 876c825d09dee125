from __future__ import annotations

import datetime as dt

import pytest
from order_model import EDGE, EDGE_SUMMARY, write_tables

from orderlens.plans import pipeline
from orderlens.schemas import ORDERS
from orderlens.sources.jdbc import read_jdbc, resolve_url, to_jdbc, write_jdbc
from orderlens.sources.tables import SourceError, extract, table_row_counts

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_ill_typed_column_fails_naming_it(spark, tmp_path):
    folder = write_tables(spark, EDGE, str(tmp_path / "t"))
    (spark.read.parquet(f"{folder}/customers.parquet")
     .selectExpr("CAST(customer_id AS STRING) AS customer_id", "customer_name", "email", "city",
                 "registration_date")
     .write.mode("overwrite").parquet(f"{folder}/customers_text.parquet"))
    spark.read.parquet(f"{folder}/customers_text.parquet").write.mode("overwrite").parquet(
        f"{folder}/customers.parquet")
    with pytest.raises(SourceError, match="customers: column customer_id"):
        extract(spark, folder)


def test_missing_column_fails_naming_it(spark, tmp_path):
    folder = write_tables(spark, EDGE, str(tmp_path / "t"))
    spark.read.parquet(f"{folder}/products.parquet").drop("category").write.mode("overwrite") \
        .parquet(f"{folder}/products2.parquet")
    spark.read.parquet(f"{folder}/products2.parquet").write.mode("overwrite").parquet(
        f"{folder}/products.parquet")
    with pytest.raises(SourceError, match="products: column category is missing"):
        extract(spark, folder)


def test_row_counts_include_repeats(spark, tmp_path):
    tables = {k: list(v) for k, v in EDGE.items()}
    tables["order_items"] = tables["order_items"] + tables["order_items"][:3]
    folder = write_tables(spark, tables, str(tmp_path / "t"))
    got = {r.table_name: r.row_count for r in table_row_counts(extract(spark, folder)).collect()}
    assert got == {"customers": 6, "products": 3, "customer_orders": 10, "order_items": 15}


def test_jdbc_read_in_ranges_keeps_rows_outside_bounds_and_null_keys(spark):
    url = "jdbc:derby:memory:scan_test;create=true"
    rows = [(i, i % 5, dt.date(2024, 1, 1), "completed" if i % 3 else None) for i in range(1, 400)]
    rows += [(None, 1, None, "shipped"), (5, 0, dt.date(2024, 1, 1), None), (10_000, 2, None, "odd ")]
    write_jdbc(spark.createDataFrame(rows, ORDERS.schema), url, "ORDERS_T", properties=DERBY)
    df = read_jdbc(spark, url, "ORDERS_T", properties=DERBY, partition_column="order_id",
                   num_partitions=5, lower_bound=100, upper_bound=200)
    assert df.rdd.getNumPartitions() == 5
    assert sorted((tuple(r) for r in df.collect()), key=repr) == sorted(rows, key=repr)
    auto = read_jdbc(spark, url, "ORDERS_T", properties=DERBY, partition_column="order_id", num_partitions=3)
    assert auto.count() == len(rows)


def test_connection_url_forms():
    assert to_jdbc("postgresql+psycopg://app:s%40cret@db:5433/market") == (
        "jdbc:postgresql://db:5433/market", {"user": "app", "password": "s@cret"})
    assert to_jdbc("jdbc:postgresql://db/market") == ("jdbc:postgresql://db/market", {})


def test_environment_overrides_configured_url(spark, monkeypatch):
    monkeypatch.delenv("DATABASE_URL", raising=False)
    assert resolve_url("jdbc:derby:memory:a") == "jdbc:derby:memory:a"
    monkeypatch.setenv("DATABASE_URL", "jdbc:derby:memory:b")
    assert resolve_url("jdbc:derby:memory:a") == "jdbc:derby:memory:b"
    assert pipeline.default_targets(spark).url == "jdbc:derby:memory:b"


def test_database_with_other_table_names_is_read_in_key_ranges(spark, monkeypatch):
    from order_model import frames

    from orderlens.plans.pipeline import build_summary
    from orderlens.sources.tables import JdbcSource, ParquetSource, as_source

    url = "jdbc:derby:memory:layout_test;create=true"
    varchar = DERBY | {"createTableColumnTypes": "status VARCHAR(50)"}  # Derby can't compare its default text type
    for name, df in frames(spark, EDGE).items():
        orders = name == "customer_orders"
        write_jdbc(df, url, "orders" if orders else name, properties=varchar if orders else DERBY)
    source = JdbcSource(url, DERBY, table_names={"customer_orders": "orders"}, num_partitions=3)
    assert sorted(map(tuple, build_summary(spark, source).collect())) == EDGE_SUMMARY
    assert source.read_raw(spark, "order_items").rdd.getNumPartitions() == 3
    assert isinstance(as_source("postgresql+psycopg://app:secret@db/market"), JdbcSource)
    assert isinstance(as_source("hdfs://cluster/retail"), ParquetSource)
