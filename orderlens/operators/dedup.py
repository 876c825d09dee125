"""Removal of exact repeated rows.

Repeats are removed with ``distinct``: Spark aggregates partially inside
each map task before the shuffle, so even a group of copies that holds a
large share of a table collapses to one row per task and never lands whole
on one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows of ``df`` (projected to ``columns`` first, if given) with exact
    repeats removed; nulls compare equal to nulls.

    Projecting first lets the scan read only the columns a step needs; it
    is exact as long as the projection keeps the table's key, because rows
    that agree on the key are copies of each other.
    """
    if columns:
        df = df.select(*columns)
    return df.distinct()


def distinct_by_key(df: DataFrame, key: str, columns: list[str] | None = None) -> DataFrame:
    """One row per ``key`` value, for tables whose rows that share a key are
    copies of each other (every source table of the order model).

    That equals removing exact repeats, but the result comes out
    hash-partitioned on ``key`` alone, so a following join or aggregation on
    the key reuses the partitioning instead of shuffling again. Copies still
    combine map side before the shuffle. Filters on other columns should be
    applied before this step so they reach the scan.
    """
    if columns:
        df = df.select(*dict.fromkeys([key, *columns]))
    return df.dropDuplicates([key])
