"""Scalar column expressions of the analytics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.schemas import CANCELLED, MAX_PLAUSIBLE_QUANTITY, MONEY

# Leading or trailing white space, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# A calendar day written as four-digit year, month and day.
_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def line_total(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price") -> Column:
    """Quantity times unit price, exact: int x decimal(10,2) gives decimal(21,2)."""
    return (F.col(quantity) if isinstance(quantity, str) else quantity) * (
        F.col(unit_price) if isinstance(unit_price, str) else unit_price)


def is_revenue_status(status: Column | str = "status") -> Column:
    """True for a non-null status other than exactly ``cancelled``.

    Matching is exact: case and spaces matter, so ``Cancelled`` counts.
    """
    c = F.col(status) if isinstance(status, str) else status
    return c.isNotNull() & (c != F.lit(CANCELLED))


def is_plausible_quantity(quantity: Column | str = "quantity",
                          max_quantity: int = MAX_PLAUSIBLE_QUANTITY) -> Column:
    """True for a non-null quantity of at most ``max_quantity`` units."""
    c = F.col(quantity) if isinstance(quantity, str) else quantity
    return c.isNotNull() & (c <= F.lit(max_quantity))


def round_half_up_cents(value: Column) -> Column:
    """Round a decimal half-up to two places (0.505 gives 0.51) as money."""
    return F.round(value, 2).cast(MONEY)


def trim_to_null(c: Column | str) -> Column:
    """Strip surrounding white space; an empty result becomes null."""
    col = F.col(c) if isinstance(c, str) else c
    stripped = F.regexp_replace(col, _EDGE_SPACE, "")
    return F.when(stripped == F.lit(""), F.lit(None).cast("string")).otherwise(stripped)


def parse_iso_date(c: Column | str) -> Column:
    """Trimmed ``yyyy-mm-dd`` text naming a real calendar day, else null."""
    text = trim_to_null(c)
    return F.when(text.rlike(_ISO_DAY), F.try_to_date(text, "yyyy-MM-dd"))


def char_len(c: Column | str) -> Column:
    """Length in Unicode code points, untrimmed."""
    return F.char_length(F.col(c) if isinstance(c, str) else c)


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when two values differ, treating two nulls as equal."""
    return ~a.eqNullSafe(b)
