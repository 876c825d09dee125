"""Data and helpers that several test modules share."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal
from pathlib import Path

from orderlens.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS

SQL_DIR = Path(__file__).resolve().parent.parent / "orderlens" / "plans" / "sql"


def data_dir(name: str) -> str:
    """A folder of sample tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


# A small order model built for the tests. It covers: a cancelled order
# that would otherwise decide a top category, quantities 100 (kept) and 101
# (dropped), an order whose only line is dropped, revenue per order rather
# than per line, a null city, a half-cent average (0.505), a category tie,
# an order without lines, and names that need CSV quoting.
EDGE = {
    "customers": [
        (1, "Ada One", "c1@example.com", "Northport", d("2020-01-01")),
        (2, "Bo O'Two", "c2@example.com", None, d("2020-01-02")),
        (3, "Cy Three", "c3@example.com", "Northport", d("2020-01-03")),
        (4, "Di Four", "c4@example.com", "Eastvale", d("2020-01-04")),
        (5, 'Ed, "Five"', "c5@example.com", "Eastvale", d("2020-01-05")),
        (6, "Flo Six", "c6@example.com", "Eastvale", d("2020-01-06")),
    ],
    "products": [
        (10, "Wrench", "Tools", Decimal("10.00")),
        (11, "Dice", "Games", Decimal("2.50")),
        (12, "Pin", "Office", Decimal("0.01")),
    ],
    "customer_orders": [
        (100, 1, d("2021-03-01"), "completed"),
        (101, 1, d("2021-03-02"), "shipped"),
        (102, 1, d("2021-03-03"), "cancelled"),
        (103, 1, d("2021-03-04"), "completed"),
        (104, 2, d("2021-03-05"), "processing"),
        (105, 2, d("2021-03-06"), "completed"),
        (106, 3, d("2021-03-07"), "cancelled"),
        (107, 5, d("2021-03-08"), "completed"),
        (108, 5, d("2021-03-09"), "completed"),
        (109, 6, d("2021-03-10"), "completed"),
    ],
    "order_items": [
        (1, 100, 10, 3), (2, 100, 11, 4), (3, 101, 11, 2), (4, 101, 12, 101),
        (5, 102, 11, 90), (6, 103, 10, 500), (7, 104, 12, 100), (8, 105, 12, 1),
        (9, 106, 10, 1), (10, 107, 10, 1), (11, 107, 11, 4), (12, 109, 10, 101),
    ],
}

EDGE_SUMMARY = [
    (1, "Ada One", "Northport", 2, Decimal("45.00"), Decimal("22.50"), "Tools"),
    (2, "Bo O'Two", None, 2, Decimal("1.01"), Decimal("0.51"), "Office"),
    (5, 'Ed, "Five"', "Eastvale", 1, Decimal("20.00"), Decimal("20.00"), "Games"),
]

SPECS = {"customers": CUSTOMERS, "products": PRODUCTS, "customer_orders": ORDERS,
         "order_items": ORDER_ITEMS}


def frames(spark, rows_by_table: dict) -> dict:
    return {name: spark.createDataFrame(rows, SPECS[name].schema) for name, rows in rows_by_table.items()}


def write_tables(spark, rows_by_table: dict, folder: str) -> str:
    """Write tables as ``<folder>/<name>.parquet`` and return the folder."""
    for name, df in frames(spark, rows_by_table).items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
