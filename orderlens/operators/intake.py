"""Loading raw sign-up rows into the customers table.

Raw rows arrive as text in load order. They are conformed to the declared
customer types (trimmed text, empty as null, strict ``yyyy-mm-dd`` dates),
checked against the declared lengths, and accepted when their email is new:
held neither by an existing customer nor by an accepted row earlier in load
order. Accepted rows get new customer keys continuing after the largest
existing key, in load order, with no gaps.

The email rule is a grouping, not a sequential scan: among valid rows
sharing an email only the first in load order can be accepted, and only if
no existing customer holds that email. Grouping combines inside map tasks,
so one email repeated across a large share of the rows stays cheap.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.columns import char_len, parse_iso_date, trim_to_null
from orderlens.operators.keys import assign_dense_ids
from orderlens.schemas import CUSTOMERS, TableSpec


def _from_text(c: str, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return trim_to_null(c)
    if isinstance(dtype, T.DateType):
        return parse_iso_date(c)
    return trim_to_null(c).try_cast(dtype)


def conform_text(raw: DataFrame, spec: TableSpec, passthrough: tuple[str, ...] = (),
                 skip: tuple[str, ...] = ()) -> DataFrame:
    """Raw text rows conformed to a table's declared types, with ``valid``.

    Text is trimmed and an empty value becomes null; dates must be
    ``yyyy-mm-dd`` naming a real day; other types are converted when the
    text fits them, else null. A row is valid when every declared not-null
    column has a value, every text value fits its declared length, and no
    non-empty text failed to convert. ``passthrough`` columns are copied
    first; ``skip`` names declared columns the raw rows do not carry.
    """
    fields = [f for f in spec.schema.fields if f.name not in skip]
    typed = [_from_text(f.name, f.dataType).alias(f.name) for f in fields]
    conformed = raw.select(*passthrough, *typed, *[trim_to_null(f.name).alias(f"_raw_{f.name}")
                                                   for f in fields])
    checks = [F.col(c).isNotNull() for c in spec.not_null if c not in skip]
    checks += [F.col(c).isNull() | (char_len(c) <= F.lit(n)) for c, n in spec.max_lengths.items()
               if c not in skip]
    checks += [F.col(f"_raw_{f.name}").isNull() | F.col(f.name).isNotNull() for f in fields]
    valid = reduce(lambda a, b: a & b, checks, F.lit(True))
    return (conformed.withColumn("valid", F.coalesce(valid, F.lit(False)))
            .drop(*[f"_raw_{f.name}" for f in fields]))


def conform_intake(raw: DataFrame) -> DataFrame:
    """Raw sign-up rows conformed to the customer columns, with ``valid``.

    Valid rows have a name and an email within their declared lengths, a
    city that is null or within its length, and a real registration day:
    exactly the declared constraints of the customers table. Email
    uniqueness is not checked here.
    """
    return conform_text(raw, CUSTOMERS, passthrough=("load_seq", "source"), skip=("customer_id",))


def number_valid_rows(conformed: DataFrame, start: int = 1) -> DataFrame:
    """``(load_seq, row_id)`` for valid rows: their rank in load order."""
    valid = conformed.where(F.col("valid")).select("load_seq")
    return assign_dense_ids(valid, ["load_seq"], "row_id", start=start)


def accept_rows(conformed: DataFrame, taken_emails: DataFrame) -> DataFrame:
    """``conformed`` with ``accepted``: valid, and the first valid row in load
    order for an email no row of ``taken_emails`` holds."""
    first = (conformed.where(F.col("valid")).groupBy("email")
             .agg(F.min("load_seq").alias("load_seq")))
    taken = taken_emails.select("email").where(F.col("email").isNotNull()).distinct()
    winners = first.join(taken, "email", "left_anti").select("load_seq", F.lit(True).alias("_won"))
    return (conformed.join(winners, "load_seq", "left")
            .withColumn("accepted", F.coalesce(F.col("_won"), F.lit(False))).drop("_won"))


def max_customer_id(*tables: DataFrame) -> int:
    """The largest ``customer_id`` across ``tables``, or 0."""
    best = 0
    for t in tables:
        value = t.agg(F.max("customer_id")).collect()[0][0]
        if value is not None:
            best = max(best, int(value))
    return best


def load_intake(conformed: DataFrame, taken_emails: DataFrame, first_key: int) -> DataFrame:
    """One row per intake row: conformed fields, ``accepted``, and for
    accepted rows a new ``customer_id`` from ``first_key`` upward in load order."""
    decided = accept_rows(conformed, taken_emails)
    keys = assign_dense_ids(decided.where(F.col("accepted")).select("load_seq"), ["load_seq"],
                            "customer_id", start=first_key)
    return (decided.join(keys, "load_seq", "left")
            .select("load_seq", "customer_id", "customer_name", "email", "city",
                    "registration_date", "accepted"))


def intake_load(raw: DataFrame, customers: DataFrame) -> DataFrame:
    """Conform, accept and key raw sign-up rows against the existing customers."""
    return load_intake(conform_intake(raw), customers.select("email"),
                       max_customer_id(customers) + 1)


def as_customers(loaded: DataFrame) -> DataFrame:
    """Accepted intake rows in the customers table layout."""
    return loaded.where(F.col("accepted")).select(*CUSTOMERS.columns)


def as_rejected(loaded: DataFrame) -> DataFrame:
    """Rejected intake rows, as far as they could be read."""
    return loaded.where(~F.col("accepted")).select(
        "load_seq", "customer_name", "email", "city", "registration_date")


def taken_emails_report(conformed: DataFrame, customers: DataFrame) -> DataFrame:
    """Valid sign-up rows whose email was taken: ``held_by_customer``, or
    ``held_by_load_seq`` if a row earlier in load order took it."""
    valid = conformed.where("valid").select("load_seq", "email")
    first = valid.groupBy("email").agg(F.min("load_seq").alias("first_seq"))
    holders = customers.where("email is not null").groupBy("email").agg(F.min("customer_id").alias("held_by_customer"))
    held = first.join(holders, "email", "left")
    return (valid.join(held, "email").where("held_by_customer is not null or load_seq > first_seq")
            .select("load_seq", "email", "held_by_customer",
                    F.when(F.col("held_by_customer").isNull(), F.col("first_seq")).alias("held_by_load_seq")))
