"""Approximate aggregates: distinct buyers and order-value quantiles.

Both use Spark's mergeable sketches (HyperLogLog++ for distinct counts,
Greenwald-Khanna summaries for percentiles), which are built per map task
and merged, so their memory does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.schemas import MONEY

# Relative standard deviation of the distinct-count sketch; 1% keeps every
# estimate well inside a 10% error bound.
BUYERS_RSD = 0.01
# Percentile accuracy: rank error at most 1/accuracy of the row count.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.25, 0.5, 0.75, 0.99)


def approx_buyers_per_category(lines: DataFrame, rsd: float = BUYERS_RSD) -> DataFrame:
    """Per category of surviving lines, the approximate number of distinct
    buyers (non-null customer ids); a null category is its own group."""
    return (lines.groupBy("category")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("buyers")))


def order_values(lines: DataFrame) -> DataFrame:
    """Value of each order with surviving lines: the sum of its non-null
    line totals; orders whose value is null are left out."""
    return (lines.groupBy("order_id").agg(F.sum("line_total").alias("order_value"))
            .where(F.col("order_value").isNotNull()))


def order_value_quantiles(lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row: the number of valued orders and approximate p25, p50, p75
    and p99 of order value."""
    pct = F.percentile_approx("order_value", list(QUANTILES), accuracy)
    out = order_values(lines).agg(F.count(F.lit(1)).alias("n_orders"), pct.alias("q"))
    return out.select("n_orders", *[F.col("q")[i].cast(MONEY).alias(name)
                                    for i, name in enumerate(("p25", "p50", "p75", "p99"))])
