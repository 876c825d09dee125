"""Declared schemas and constraints of the retail order model.

Each source table is a flat struct with 64-bit keys. The constraint specs
drive the audits (not-null, keys, uniqueness, references, positivity,
status domain and text lengths) and the type conformance of raw rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The four order statuses a stored order may carry; all but cancelled count
# toward revenue.
ORDER_STATUSES = ("completed", "shipped", "processing", "cancelled")
CANCELLED = "cancelled"

# Largest plausible quantity on one order line; larger ones are entry errors.
MAX_PLAUSIBLE_QUANTITY = 100

MONEY = T.DecimalType(18, 2)
PRICE = T.DecimalType(10, 2)


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent_table: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: str
    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    positive: tuple[str, ...] = ()
    domains: dict[str, tuple[str, ...]] = field(default_factory=dict)
    max_lengths: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


CUSTOMERS = TableSpec(
    name="customers",
    schema=_struct(("customer_id", T.LongType()), ("customer_name", T.StringType()),
                   ("email", T.StringType()), ("city", T.StringType()),
                   ("registration_date", T.DateType())),
    key="customer_id",
    not_null=("customer_name", "email", "registration_date"),
    unique=("email",),
    max_lengths={"customer_name": 100, "email": 150, "city": 50},
)

PRODUCTS = TableSpec(
    name="products",
    schema=_struct(("product_id", T.LongType()), ("product_name", T.StringType()),
                   ("category", T.StringType()), ("unit_price", PRICE)),
    key="product_id",
    not_null=("product_name", "category", "unit_price"),
    positive=("unit_price",),
    max_lengths={"product_name": 150, "category": 50},
)

ORDERS = TableSpec(
    name="customer_orders",
    schema=_struct(("order_id", T.LongType()), ("customer_id", T.LongType()),
                   ("order_date", T.DateType()), ("status", T.StringType())),
    key="order_id",
    not_null=("customer_id", "order_date", "status"),
    foreign_keys=(ForeignKey("customer_id", "customers", "customer_id"),),
    domains={"status": ORDER_STATUSES},
    max_lengths={"status": 20},
)

ORDER_ITEMS = TableSpec(
    name="order_items",
    schema=_struct(("item_id", T.LongType()), ("order_id", T.LongType()),
                   ("product_id", T.LongType()), ("quantity", T.IntegerType())),
    key="item_id",
    not_null=("order_id", "product_id", "quantity"),
    foreign_keys=(ForeignKey("order_id", "customer_orders", "order_id"),
                  ForeignKey("product_id", "products", "product_id")),
    positive=("quantity",),
)

ORDER_UPDATES = TableSpec(
    name="order_updates",
    schema=_struct(("order_id", T.LongType()), ("customer_id", T.LongType()),
                   ("order_date", T.DateType()), ("status", T.StringType()),
                   ("changed_at", T.TimestampType()), ("received_at", T.TimestampType())),
    key="order_id",
)

CUSTOMER_INTAKE = TableSpec(
    name="customer_intake",
    schema=_struct(("load_seq", T.LongType()), ("source", T.StringType()),
                   ("customer_name", T.StringType()), ("email", T.StringType()),
                   ("city", T.StringType()), ("registration_date", T.StringType())),
    key="load_seq",
    max_lengths={"customer_name": 100, "email": 150, "city": 50},
)

# A supplier's price list, whose prices come as floating-point numbers.
PRICE_LIST = TableSpec(
    name="part",
    schema=_struct(("p_partkey", T.LongType()), ("p_name", T.StringType()), ("p_type", T.StringType()),
                   ("p_retailprice", T.DoubleType())),
    key="p_partkey",
)

# Outcome of an intake load: one row for each sign-up row.
INTAKE_RESULTS = _struct(
    ("load_seq", T.LongType()), ("customer_id", T.LongType()), ("customer_name", T.StringType()),
    ("email", T.StringType()), ("city", T.StringType()), ("registration_date", T.DateType()),
    ("accepted", T.BooleanType()),
)

# The four tables the analytics read, parents first.
SOURCE_TABLES: dict[str, TableSpec] = {
    spec.name: spec for spec in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)
}

ALL_TABLES: dict[str, TableSpec] = {
    **SOURCE_TABLES, ORDER_UPDATES.name: ORDER_UPDATES, CUSTOMER_INTAKE.name: CUSTOMER_INTAKE,
    PRICE_LIST.name: PRICE_LIST,
}

SUMMARY_SCHEMA = _struct(
    ("customer_id", T.LongType()), ("customer_name", T.StringType()), ("city", T.StringType()),
    ("total_orders", T.LongType()), ("total_revenue", MONEY), ("avg_order_value", MONEY),
    ("top_category", T.StringType()),
)
SUMMARY_COLUMNS = [f.name for f in SUMMARY_SCHEMA.fields]
