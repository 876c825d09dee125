"""Mixing sources to target weights, within a limit of epochs for each source.

Targets come from capped water-filling: the budget is split by weight, sources
above their limit are clamped to it, and what they leave is split again among
the others until none is above. A source whose target is 2.3 times its size is
then taken twice in whole, and 0.3 of it once more: documents are put in a
seeded random order, and those up to 0.3 of the source's words are repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import documents, free_name, stored

WORD = r"[^\x20\x09-\x0D]+"
SLICES = 4096  # of each source's random order; only one of them is looked at row by row
RESULT = ["size", "source_size", "target", "repeats", "taken"]


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, budget: float | None = None, max_epochs: float = 3.0) -> DataFrame:
    """``sources`` (``source``, ``source_size``, ``weight``) with ``target``.

    ``budget`` is in words and defaults to the size of all sources. Only two
    sums for each round of clamping reach the driver. Sources without a
    positive weight get nothing. If every source reaches its limit, the mix
    is smaller than the budget.
    """
    limit = max_epochs * F.col("source_size")
    share = F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).cast("double")
    total = budget
    if total is None:
        total = float(sources.agg(F.sum("source_size")).first()[0] or 0)
    level, clamped = 0.0, -1
    while True:
        full = limit <= share * level
        sums = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, share)),
                           F.count(F.when(full, 1))).first()
        if not sums[1] or sums[2] == clamped:
            break
        level, clamped = max(0.0, total - (sums[0] or 0.0)) / sums[1], sums[2]
    return sources.withColumn("target", F.least(limit, share * level))


def mix(docs: DataFrame, weights: DataFrame, budget: float | None = None, max_epochs: float = 3.0,
        seed: int = 7) -> DataFrame:
    """``docs`` with how often the mix takes each document.

    ``weights`` has one row for each ``source`` with its ``weight``. Adds
    ``size`` in words (null text: 0), ``source_size``, ``target`` (both of the
    document's source), ``repeats`` and ``taken``, which is size times
    repeats; these replace columns of the same names. Null is a source like
    any other; a source that ``weights`` lacks is not taken. Rows that repeat
    a ``doc_id`` within a source are taken equally often. The order depends on
    ``seed`` and ``doc_id`` only, so reruns agree.
    """
    docs = docs.drop(*RESULT)
    order = F.xxhash64(F.lit(seed), "doc_id")
    sized = stored(docs.select("source", order.alias("place"), word_count(F.col("text")).alias("size"))
                   .withColumn("slice", F.shiftrightunsigned("place", 52)), "sized")
    sums = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    sources = sums.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    known = weights.select(F.col("source").alias("named"), "weight")
    sources = stored(sources.join(known, F.col("source").eqNullSafe(F.col("named")), "left").drop("named"), "sources")
    targets = water_fill(sources, budget, max_epochs).withColumn(
        "epochs", F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0)))
    targets = targets.withColumn("whole", F.floor("epochs").cast("int")).withColumn(
        "part", (F.col("epochs") - F.col("whole")) * F.col("source_size"))

    # The slice in which the words of the partial repetition run out, and the place in it.
    upto = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    edges = (sums.withColumn("before", F.coalesce(F.sum("slice_size").over(upto), F.lit(0)))
             .join(targets.select(F.col("source").alias("of"), "part"), F.col("source").eqNullSafe(F.col("of")))
             .where("part > before and part <= before + slice_size")
             .select("of", F.col("slice").alias("edge"), F.col("part") - F.col("before")))
    edges = edges.toDF("of", "edge", "left")
    run = Window.partitionBy("source", "slice").orderBy("place")
    last = (sized.join(edges, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("edge")))
            .withColumn("after", F.sum("size").over(run))
            .groupBy("source", "slice")
            .agg(F.max(F.when(F.col("after") - F.col("size") / 2 <= F.col("left"), F.col("place"))).alias("last")))
    cuts = stored(
        targets.join(last.select(F.col("source").alias("of"), F.col("slice").alias("edge"), "last"),
                     F.col("source").eqNullSafe(F.col("of")), "left")
        .select(F.struct("source").alias("of"), "source_size", "target", "whole", "edge", "last"), "cuts")

    place, of, whole, edge, last_place = (free_name(docs, x) for x in ("place", "of", "whole", "edge", "last"))
    cuts = cuts.toDF(of, "source_size", "target", whole, edge, last_place)
    at = F.shiftrightunsigned(place, 52)
    again = (at < F.col(edge)) | ((at == F.col(edge)) & (F.col(place) <= F.col(last_place)))
    return (docs.withColumn(place, order).withColumn("size", word_count(F.col("text")))
            .join(cuts, F.col("source").eqNullSafe(F.col(f"{of}.source")))
            .withColumn("repeats", F.col(whole) + F.coalesce(again, F.lit(False)).cast("int"))
            .withColumn("taken", F.col("size") * F.col("repeats"))
            .select(*docs.columns, *RESULT))


def cycled_weights(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, repeating, for the sources by code point, null last.

    The ranking sees one row for each source, not the documents.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return docs.select("source").distinct().select("source", (F.pmod(rank - 1, F.lit(cycle)) + 1.0).alias("weight"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed by source weights 1, 2, 3, at most three times each."""
    docs = documents(spark, folder)
    return mix(docs, cycled_weights(docs)).select("doc_id", "size", "source_size", "target", "taken", "repeats")
