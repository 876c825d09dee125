"""Row filters of the analytics.

Both predicates are plain comparisons on stored columns, so Catalyst pushes
them through the de-duplication and into the Parquet scan (row-group
skipping on ``quantity`` statistics, and a dictionary filter on ``status``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlens.functions.columns import is_plausible_quantity, is_revenue_status
from orderlens.operators.dedup import distinct_rows
from orderlens.schemas import MAX_PLAUSIBLE_QUANTITY


def drop_cancelled(orders: DataFrame) -> DataFrame:
    """Orders that count toward revenue: a non-null status other than
    exactly ``cancelled``."""
    return orders.where(is_revenue_status("status"))


def drop_suspicious(items: DataFrame, max_quantity: int = MAX_PLAUSIBLE_QUANTITY) -> DataFrame:
    """Order lines with a non-null quantity of at most ``max_quantity``.

    Only the line goes; other lines of the same order stay.
    """
    return items.where(is_plausible_quantity("quantity", max_quantity))


def revenue_orders(orders: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct non-cancelled orders."""
    return drop_cancelled(distinct_rows(orders, columns))
