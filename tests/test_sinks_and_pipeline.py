from __future__ import annotations

import copy
from decimal import Decimal

import pytest
from order_model import EDGE, EDGE_SUMMARY, write_tables

from orderlens.operators.checks import ValidationError
from orderlens.plans import pipeline
from orderlens.schemas import SUMMARY_SCHEMA
from orderlens.sources.sinks import (
    Files,
    VersionedTable,
    read_back_table,
    read_csv_file,
    write_csv_file,
    write_table,
)

# Made-up summary rows whose text needs quoting, keeps spaces, or is empty.
AWKWARD = [
    (1, 'Ed, "Five"', "  padded  ", 1, Decimal("20.00"), Decimal("20.00"), "Games"),
    (2, "line\nbreak", None, 2, Decimal("0.10"), Decimal("0.05"), None),
    (3, "Ünïcødé ٱلعربية", "", 3, Decimal("1234567.89"), Decimal("411522.63"), 'quote "q"'),
]


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_csv_round_trip_keeps_values(spark, out_dir):
    df = spark.createDataFrame(AWKWARD, SUMMARY_SCHEMA)
    path = f"{out_dir}/output/customer_analytics.csv"
    write_csv_file(df, path, sort_by=["customer_id"])
    text = open(path, encoding="utf-8").read()
    assert text.splitlines()[0] == ",".join(SUMMARY_SCHEMA.fieldNames())
    assert '"Ed, ""Five"""' in text and "  padded  " in text and "20.00" in text
    back = rows(read_csv_file(spark, path, SUMMARY_SCHEMA))
    expected = sorted(r if r[2] != "" else r[:2] + (None,) + r[3:] for r in AWKWARD)
    assert back == expected


def test_csv_is_sorted_and_rerun_replaces(spark, out_dir):
    path = f"{out_dir}/c.csv"
    df = spark.createDataFrame(list(reversed(AWKWARD)), SUMMARY_SCHEMA).repartition(3)
    write_csv_file(df, path, sort_by=["customer_id"])
    write_csv_file(df.where("customer_id > 1"), path, sort_by=["customer_id"])
    ids = [r.customer_id for r in read_csv_file(spark, path, SUMMARY_SCHEMA).collect()]
    assert ids == [2, 3]


def test_empty_csv_has_header_only(spark, out_dir):
    path = f"{out_dir}/empty.csv"
    write_csv_file(spark.createDataFrame([], SUMMARY_SCHEMA), path, sort_by=["customer_id"])
    assert open(path).read() == ",".join(SUMMARY_SCHEMA.fieldNames()) + "\n"


def test_table_sink_overwrites_and_is_idempotent(spark, out_dir):
    df = spark.createDataFrame(AWKWARD, SUMMARY_SCHEMA)
    write_table(df, "customer_analytics")
    write_table(df, "customer_analytics")
    assert rows(read_back_table(spark, "customer_analytics", SUMMARY_SCHEMA)) == sorted(AWKWARD)
    write_table(spark.createDataFrame([], SUMMARY_SCHEMA), "customer_analytics")
    back = read_back_table(spark, "customer_analytics", SUMMARY_SCHEMA)
    assert back.count() == 0 and back.columns == SUMMARY_SCHEMA.fieldNames()


def test_table_sink_over_jdbc(spark):
    url = "jdbc:derby:memory:sink_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    df = spark.createDataFrame(AWKWARD, SUMMARY_SCHEMA)
    write_table(df, "CUSTOMER_ANALYTICS", url=url, properties=props)
    write_table(df, "CUSTOMER_ANALYTICS", url=url, properties=props)
    back = read_back_table(spark, "CUSTOMER_ANALYTICS", SUMMARY_SCHEMA, url=url, properties=props)
    assert rows(back) == sorted(AWKWARD)


def test_versioned_table_keeps_old_version_until_complete(spark, out_dir):
    table = VersionedTable(spark, f"{out_dir}/t")
    table.write(spark.range(3).toDF("id"))
    first = table.version()
    with pytest.raises(Exception):
        table.write(spark.range(3).selectExpr("raise_error('stop') AS id"))
    assert table.version() == first and table.read().count() == 3


def test_pipeline_publishes_both_outputs(spark, out_dir, edge_source):
    targets = pipeline.default_targets(spark)
    report = pipeline.run_pipeline(spark, edge_source, targets)
    assert all(report.values()) and len(report) == 5
    table, csv = pipeline.read_outputs(spark, targets)
    assert rows(table) == EDGE_SUMMARY and rows(csv) == EDGE_SUMMARY
    pipeline.run_pipeline(spark, edge_source, targets)
    assert rows(pipeline.read_outputs(spark, targets)[0]) == EDGE_SUMMARY


def test_failed_check_writes_nothing(spark, out_dir, tmp_path):
    good = write_tables(spark, EDGE, str(tmp_path / "good"))
    targets = pipeline.default_targets(spark)
    pipeline.run_pipeline(spark, good, targets)
    bad_tables = copy.deepcopy(EDGE)
    bad_tables["customers"][0] = (1, None, "c1@example.com", "Northport", EDGE["customers"][0][4])
    bad = write_tables(spark, bad_tables, str(tmp_path / "bad"))
    with pytest.raises(ValidationError) as err:
        pipeline.run_pipeline(spark, bad, targets)
    assert err.value.failed == ["customer_name_not_null"]
    table, csv = pipeline.read_outputs(spark, targets)
    assert rows(table) == EDGE_SUMMARY and rows(csv) == EDGE_SUMMARY


@pytest.mark.parametrize("killed", [False, True])
def test_stop_between_outputs_leaves_them_on_the_same_run(spark, out_dir, tmp_path, monkeypatch, killed):
    first = write_tables(spark, EDGE, str(tmp_path / "first"))
    targets = pipeline.default_targets(spark)
    pipeline.run_pipeline(spark, first, targets)
    changed = copy.deepcopy(EDGE)
    changed["order_items"].append((20, 108, 12, 5))
    second = write_tables(spark, changed, str(tmp_path / "second"))
    with monkeypatch.context() as m:
        if killed:  # a dead process can't finish what it began
            m.setattr(pipeline, "recover", lambda *_: None)
        with pytest.raises(RuntimeError):
            pipeline.run_pipeline(spark, second, targets, stop_between=True)
    table, csv = pipeline.read_outputs(spark, targets)
    assert rows(table) == rows(csv)
    assert all(r.identical for r in pipeline.compare_outputs(table, csv).collect())
    assert {r.customer_id: r.total_orders for r in table.collect()}[5] == 2


@pytest.mark.parametrize("step", ["stage", "write_text", "replace"])
def test_stop_at_any_step_of_a_commit_keeps_earlier_rows(spark, out_dir, monkeypatch, step):
    table = VersionedTable(spark, f"{out_dir}/t")
    table.write(spark.range(3).toDF("id"))

    def stop(*_args, **_kwargs):
        raise RuntimeError("stop")

    with monkeypatch.context() as m:
        m.setattr(VersionedTable if step == "stage" else Files, step, stop)
        with pytest.raises(RuntimeError):
            table.append(spark.range(3, 5).toDF("id"))
    table.append(spark.range(5, 6).toDF("id"))
    assert rows(table.read()) == [(0,), (1,), (2,), (5,)]


def test_file_replaces_another_through_the_cluster_file_system(spark, tmp_path):
    files = Files(spark, str(tmp_path))
    files.local = False  # as on a file system whose plain rename doesn't replace
    for text in ("one", "two"):
        files.write_text(f"{tmp_path}/f", text)
        assert files.read_text(f"{tmp_path}/f") == text


def test_bucketed_table_replaces_only_given_buckets(spark, out_dir):
    from pyspark.sql import functions as F

    from orderlens.sources.sinks import BucketedTable

    table = BucketedTable(spark, f"{out_dir}/b", "k", buckets=8)
    table.write(spark.range(0, 200).select(F.col("id").alias("k"), F.lit("old").alias("v")))
    touched = spark.createDataFrame([(3,), (150,)], "k bigint")
    buckets = [r[0] for r in touched.select(table.bucket_of().alias("b")).distinct().collect()]
    kept = table.read(buckets=buckets).join(touched, "k", "left_anti")
    table.replace(kept.unionByName(touched.withColumn("v", F.lit("new"))), buckets)
    got = {r.k: r.v for r in table.read().collect()}
    assert len(got) == 200
    assert {k for k, v in got.items() if v == "new"} == {3, 150}
    assert table.read(buckets=buckets).count() < 200
