"""Dense surrogate keys 1..N in a given order, computed in parallel.

A global ``row_number()`` would pull every row into one task. Instead the rows
are dealt into ranges of the ordering columns, each range is numbered on its
own, and the row counts of the ranges before it (one row per range) are added.
The keys are exactly 1..N with no gaps, whatever the number of ranges. Equal
values lie in one range, so ranks with ties work in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import cut_lineage

RANGES_CONF = "spark.orderlens.key.ranges"


def _ranked(df: DataFrame, order_by: list[Column], rank: Column, out: str, ranges: int | None) -> DataFrame:
    """``df`` with ``rank`` over all rows in column ``out``, worked out range by range.

    Rows are evaluated once and kept in the checkpoint folder, so that counting
    and ranking see the same ranges.
    """
    conf = df.sparkSession.conf
    ranges = ranges or int(conf.get(RANGES_CONF, conf.get("spark.sql.shuffle.partitions")))
    dealt = cut_lineage(df.repartitionByRange(ranges, *order_by).withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("_range").count().select(
        "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    return (dealt.withColumn("_rank", rank.over(Window.partitionBy("_range").orderBy(*order_by)))
            .join(F.broadcast(offsets), "_range", "inner")
            .withColumn(out, (F.col("_before") + F.col("_rank")).cast("bigint"))
            .drop("_range", "_rank", "_before"))


def assign_dense_ids(df: DataFrame, order_by: list[str], id_col: str, *, start: int = 1,
                     ranges: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering the rows ``start, start+1, ...`` in the order
    of ``order_by`` (ties broken by the later columns).

    ``ranges`` defaults to the setting ``spark.orderlens.key.ranges``, and that
    to the number of shuffle partitions.
    """
    return _ranked(df, [F.col(c) for c in order_by], F.row_number(), id_col, ranges).withColumn(
        id_col, F.col(id_col) + F.lit(start - 1))


def count_smaller(df: DataFrame, column: str, out: str, ranges: int | None = None) -> DataFrame:
    """Add ``out``, the number of rows with a smaller value of ``column``; null is smallest."""
    return _ranked(df, [F.col(column).asc_nulls_first()], F.rank(), out, ranges).withColumn(out, F.col(out) - 1)
