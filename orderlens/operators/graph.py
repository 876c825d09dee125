"""Groups of rows that links connect, directly or through others."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.session import cut_lineage

Keep = Callable[[DataFrame], DataFrame]


def _lowest(pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``low``, the smallest of each ``a`` and its ``b``s."""
    low = pairs.groupBy("a").agg(F.min("b").alias("low"))
    return pairs.join(low, "a").withColumn("low", F.least("a", "low"))


def components(links: DataFrame, keep: Keep = cut_lineage) -> DataFrame:
    """``node`` and ``label``, the smallest node it is connected with, for links ``a``, ``b``.

    Nodes without links don't appear. Alternates two steps until nothing
    changes: every node links its larger neighbours to its smallest one, then
    its smaller neighbours and itself to their smallest. The number of rounds
    grows with the logarithm of the longest path, and no round needs the
    neighbours of a node in one place. ``keep`` stores what a round leaves.
    """
    links = keep(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())
        state = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _lowest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _lowest(keep(large))
        links = keep(small.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                    F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
                     .select("x.*").where("a <> b").distinct())


def pairs_across(places: DataFrame, key: str, fits: Callable[[Column, Column], Column], keep: Keep = cut_lineage) -> DataFrame:
    """Pairs ``a``, ``b`` of nodes with different labels that share a ``key`` and fit, each pair once.

    ``places`` has the key, ``node``, ``label`` and what ``fits`` compares. The
    members of a key's largest component are never paired with each other, so a
    large group costs no more than its size for each node outside it.
    """
    counts = places.groupBy(key, "label").count()
    split = counts.groupBy(key).agg(F.max_by("label", F.struct("count", "label")).alias("largest"),
                                    F.count(F.lit(1)).alias("parts")).where("parts > 1").drop("parts")
    inside = keep(places.join(split, key))
    x, y = (inside.select(key, F.struct(*(c for c in inside.columns if c != key)).alias(n)) for n in "xy")
    once = (F.col("y.label") == F.col("y.largest")) | (F.col("x.node") < F.col("y.node"))
    return (x.where("x.label <> x.largest").join(y, key)
            .where((F.col("x.label") != F.col("y.label")) & once & fits(F.col("x"), F.col("y")))
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
