"""Quality checks on the customer summary.

A check is an aggregate expression that counts violating rows. All checks
of a report are evaluated in a single aggregation over the summary, then
turned into one ``(check_name, violations, passed)`` row each; only that
small report ever reaches the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ValidationError(ValueError):
    """Raised when a critical check fails; names every failed check."""

    def __init__(self, failed: list[str], report: dict[str, int]):
        self.failed = failed
        self.report = report
        detail = ", ".join(f"{name} ({report[name]} violations)" for name in failed)
        super().__init__(f"customer summary failed checks: {detail}")


@dataclass(frozen=True)
class Check:
    """A named violation counter over one column.

    ``kind`` is ``not_null`` (null values), ``positive`` (null, zero or
    negative values) or ``unique`` (rows minus distinct non-null values).
    """

    kind: str
    column: str
    critical: bool = True

    @property
    def name(self) -> str:
        return f"{self.column}_{self.kind}"

    def violations(self) -> Column:
        c = F.col(self.column)
        if self.kind == "not_null":
            return F.count_if(c.isNull())
        if self.kind == "positive":
            return F.count_if(c.isNull() | (c <= F.lit(0)))
        if self.kind == "unique":
            return F.count(F.lit(1)) - F.count_distinct(c)
        raise ValueError(f"unknown check kind {self.kind}")


def not_null(column: str) -> Check:
    """Rows where ``column`` is null; an empty string is not null."""
    return Check("not_null", column)


def positive(column: str) -> Check:
    """Rows where ``column`` is null, zero or negative."""
    return Check("positive", column)


def unique(column: str) -> Check:
    """Rows minus distinct non-null values of ``column``."""
    return Check("unique", column)


# The five checks that gate the customer analytics before it is written.
SUMMARY_CHECKS: tuple[Check, ...] = (
    not_null("customer_id"),
    not_null("customer_name"),
    positive("total_revenue"),
    unique("customer_id"),
    positive("total_orders"),
)


def check_report(df: DataFrame, checks: tuple[Check, ...] = SUMMARY_CHECKS) -> DataFrame:
    """One row per check: ``check_name``, ``violations`` and ``passed``.

    The report has one row per check also for an empty input.
    """
    counts = df.agg(*[F.coalesce(c.violations().cast("bigint"), F.lit(0)).alias(f"c{i}")
                      for i, c in enumerate(checks)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(c.name).alias("check_name"), F.col(f"c{i}").alias("violations"))
        for i, c in enumerate(checks)]))
    return (counts.select(rows.alias("r"))
            .select("r.check_name", "r.violations")
            .withColumn("passed", F.col("violations") == F.lit(0)))


def raise_on_failure(report_rows: list, checks: tuple[Check, ...] = SUMMARY_CHECKS) -> dict[str, bool]:
    """Turn collected report rows into ``{check_name: passed}``; raise a
    :class:`ValidationError` naming every failed critical check."""
    counts = {r["check_name"]: int(r["violations"]) for r in report_rows}
    critical = {c.name for c in checks if c.critical}
    failed = [c.name for c in checks if c.name in critical and counts[c.name] != 0]
    if failed:
        raise ValidationError(failed, counts)
    return {name: n == 0 for name, n in counts.items()}


def validate(df: DataFrame, checks: tuple[Check, ...] = SUMMARY_CHECKS) -> dict[str, bool]:
    """Run the checks on ``df``; return ``{check_name: passed}`` or raise
    :class:`ValidationError` when any critical check fails."""
    return raise_on_failure(check_report(df, checks).collect(), checks)
