from __future__ import annotations

import datetime as dt
import random

import pytest

from pyspark.sql import functions as F

from orderlens.operators.intake import conform_intake, intake_load
from orderlens.operators.keys import assign_dense_ids
from orderlens.schemas import CUSTOMER_INTAKE, CUSTOMERS

# Made-up sign-up rows: padding, upper case, bad dates, repeats and an
# email an existing customer already holds.
RAW = [
    (1, "web_form", " Ana Lopes ", " ANA@EXAMPLE.COM ", "Porto ", "2025-07-01"),
    (2, "store_kiosk", "Ben", "ben@example.com", None, "31/07/2025"),
    (3, "web_form", "Cara", "cara@example.com", "", " 2025-02-30 "),
    (4, "partner_batch", "Dan", "old@example.com", "Lyon", "2025-07-02"),
    (5, "web_form", "Ana Lopes", "ANA@EXAMPLE.COM", "Porto", "2025-07-03"),
    (6, "web_form", "   ", "eve@example.com", None, "2025-07-04"),
    (7, "web_form", "Fay", "fay@example.com", "x" * 51, "2025-07-05"),
    (8, "web_form", "Gus", "gus@example.com", "Bonn", " 2025-07-06 "),
    (9, "web_form", "Hal", "hal@example.com", None, "unknown"),
    (10, "web_form", "Ivy", "ana@example.com", None, "2025-07-07"),
]
EXISTING = [(40, "Old One", "old@example.com", None, dt.date(2020, 1, 1)),
            (41, "Other", "other@example.com", "Rome", dt.date(2021, 1, 1))]


def test_conform_intake_types_and_validity(spark):
    out = {r.load_seq: r for r in conform_intake(spark.createDataFrame(RAW, CUSTOMER_INTAKE.schema)).collect()}
    assert out[1].customer_name == "Ana Lopes" and out[1].email == "ANA@EXAMPLE.COM" and out[1].city == "Porto"
    assert out[1].registration_date == dt.date(2025, 7, 1) and out[1].valid
    assert out[2].registration_date is None and not out[2].valid
    assert out[3].city is None and out[3].registration_date is None and not out[3].valid
    assert out[6].customer_name is None and not out[6].valid
    assert not out[7].valid
    assert out[8].registration_date == dt.date(2025, 7, 6) and out[8].valid
    assert not out[9].valid


def test_intake_load_accepts_first_new_email_in_load_order(spark):
    raw = spark.createDataFrame(RAW, CUSTOMER_INTAKE.schema)
    customers = spark.createDataFrame(EXISTING, CUSTOMERS.schema)
    out = {r.load_seq: (r.accepted, r.customer_id) for r in intake_load(raw, customers).collect()}
    assert out == {1: (True, 42), 2: (False, None), 3: (False, None), 4: (False, None),
                   5: (False, None), 6: (False, None), 7: (False, None), 8: (True, 43),
                   9: (False, None), 10: (True, 44)}


def test_dense_ids_match_row_number_across_many_ranges(spark):
    rng = random.Random(7)
    values = rng.sample(range(1, 10_000_000), 5000)
    df = spark.createDataFrame([(v, rng.randint(0, 3)) for v in values], "k bigint, g int")
    numbered = assign_dense_ids(df, ["k"], "id", start=11, ranges=17)
    got = {r.k: r.id for r in numbered.collect()}
    expected = {k: i + 11 for i, k in enumerate(sorted(values))}
    assert got == expected


def test_dense_ids_on_empty_input(spark):
    df = spark.createDataFrame([], "k bigint")
    assert assign_dense_ids(df, ["k"], "id").count() == 0


def test_dense_ids_have_no_gaps(spark):
    df = spark.range(0, 20_000).withColumnRenamed("id", "k")
    numbered = assign_dense_ids(df, ["k"], "id", ranges=10)
    assert numbered.agg(F.min("id"), F.max("id"), F.count_distinct("id")).first() == (1, 20_000, 20_000)


def test_conform_text_to_declared_types(spark):
    from orderlens.operators.intake import conform_text
    from orderlens.schemas import ORDER_ITEMS

    # Made-up raw order lines as text.
    raw = spark.createDataFrame([(" 1 ", "10", "7", " 3 "), ("2", "10", "x", "1"), ("3", "", "7", "2"),
                                 ("4", "11", "8", None)], "item_id string, order_id string, product_id string, quantity string")
    got = {r.item_id: (r.order_id, r.product_id, r.quantity, r.valid) for r in conform_text(raw, ORDER_ITEMS).collect()}
    assert got == {1: (10, 7, 3, True), 2: (10, None, 1, False), 3: (None, 7, 2, False), 4: (11, 8, None, False)}


def test_csv_parts_mode(spark, tmp_path):
    from orderlens.sources.sinks import write_csv_file

    df = spark.range(0, 50).selectExpr("id AS k", "CAST(id * 2 AS STRING) AS v").repartition(4)
    write_csv_file(df, str(tmp_path / "parts"), sort_by=["k"], single_file=False)
    back = spark.read.option("header", "true").csv(str(tmp_path / "parts"))
    assert sorted(int(r.k) for r in back.collect()) == list(range(50))


# Made-up sign-up rows: (load_seq, email).
def sign_ups(spark, folder: str, rows) -> None:
    raw = [(seq, "web_form", f"Name {seq}", email, None, "2025-07-01") for seq, email in rows]
    spark.createDataFrame(raw, CUSTOMER_INTAKE.schema).write.mode("overwrite").parquet(f"{folder}/customer_intake.parquet")


def test_intake_rows_load_once_after_a_stop_and_when_late(spark, out_dir, edge_source, monkeypatch):
    from orderlens.plans.jobs import load_customer_intake, store_table
    from orderlens.sources.sinks import VersionedTable

    sign_ups(spark, edge_source, [(10, "a@example.com"), (11, "b@example.com"), (12, "a@example.com")])
    follow = VersionedTable.follow
    with monkeypatch.context() as m:  # stops after the results are committed
        m.setattr(VersionedTable, "follow", lambda *_: (_ for _ in ()).throw(RuntimeError("stop")))
        with pytest.raises(RuntimeError):
            load_customer_intake(spark, edge_source)
    assert VersionedTable.follow is follow
    # The next delivery brings a new row and one with a lower number.
    sign_ups(spark, edge_source, [(5, "late@example.com"), (10, "a@example.com"), (11, "b@example.com"),
                                  (12, "a@example.com"), (13, "c@example.com")])
    for _ in range(2):
        got = sorted((r.load_seq, r.customer_id) for r in load_customer_intake(spark, edge_source).collect())
        assert got == [(5, 9), (10, 7), (11, 8), (12, None), (13, 10)]
        customers = store_table(spark, edge_source, "customers").read()
        assert sorted(r.customer_id for r in customers.collect()) == list(range(1, 11))
        rejected = store_table(spark, edge_source, "customer_intake_rejected").read()
        assert [r.load_seq for r in rejected.collect()] == [12]
