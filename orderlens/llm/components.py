"""Groups of documents that links connect, kept in the corpus jobs' shared storage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import stored
from orderlens.operators import graph


def _kept(df: DataFrame) -> DataFrame:
    return stored(df, "links")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node it is connected with, for links ``a``, ``b``."""
    return graph.components(links, _kept)


def pairs_across(places: DataFrame, key: str, fits: Callable[[Column, Column], Column]) -> DataFrame:
    """Pairs of nodes with different labels that share a ``key`` and fit; see :func:`orderlens.operators.graph.pairs_across`."""
    return graph.pairs_across(places, key, fits, _kept)


def smallest_members(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest ``first_doc`` of all nodes with its label.

    ``nodes`` has ``node`` and ``first_doc``; a node that ``labels`` lacks is on its own.
    """
    found = nodes.select("node", "first_doc").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    found = stored(found, "found")
    first = stored(found.groupBy("label").agg(F.min("first_doc").alias("component")), "components")
    return stored(found.join(first, "label").select("node", "component"), "component-ids")
