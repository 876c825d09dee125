"""A tamper-evident manifest of a dataset: one hash tree over all documents.

Every document is a leaf. Leaves form a tree for each language, and the roots of
these trees form one more tree, whose root stands for the whole dataset. Eight
neighbouring nodes share a parent, as long as more than one node remains. A
proof, the siblings on the way from a leaf to the root, shows that a document
belongs to the dataset without the others.

The tree is persistent: changing a document makes a new version that shares
every untouched node and copies only the ancestors of the leaf. The work is
dealt into aligned blocks of 4,096 neighbours, four levels high. A block's nodes
fit in a task, and its root continues as a leaf of the blocks above, which are
distributed in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.storage import documents, stored
from orderlens.operators.keys import assign_dense_ids

FANOUT = 8
LEVELS = 4  # of a block
BLOCK = FANOUT**LEVELS
PARTS = ["doc_id", "source", "lang", "n_chars", "text"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NODE = "tree long, place long, size long, digest string"


def digest(data: str) -> str:
    return sha256(data.encode("ascii")).hexdigest()


def levels_of(nodes: list[str], whole: bool) -> list[list[str]]:
    """A block's nodes level by level, from its leaves to its root.

    A block that is a ``whole`` tree ends when one node remains; one of several
    has all its levels, even if its last ones hold a single node.
    """
    levels = [nodes]
    while len(levels[-1]) > 1 if whole else len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([digest("".join(below[i:i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return levels


def siblings(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    """For each level below the root, the siblings before and after the node on the way from ``place``."""
    way = []
    for level in levels[:-1]:
        first = place // FANOUT * FANOUT
        way.append(("".join(level[first:place]), "".join(level[place + 1:first + FANOUT])))
        place //= FANOUT
    return way


def folded(leaf: str, way: list[tuple[str, str]]) -> str:
    """The root of the version with ``leaf``: its new ancestors over shared siblings."""
    for before, after in way:
        leaf = digest(before + leaf + after)
    return leaf


def _block(group: pa.Table) -> tuple[pa.Table, list[list[str]]]:
    """Rows of a block in order of their place, and its levels."""
    rows = group.sort_by("place")
    return rows, levels_of(rows["digest"].to_pylist(), rows["size"][0].as_py() <= BLOCK)


def _root(group: pa.Table) -> pa.Table:
    rows, levels = _block(group)
    place, size = rows["place"][0].as_py() // BLOCK, -(-rows["size"][0].as_py() // BLOCK)
    return pa.table({"tree": rows["tree"][:1], "place": [place], "size": [size], "digest": levels[-1]})


def _way(above: pa.Table) -> list[tuple[str, str]]:
    return list(zip(above["before"][0].as_py(), above["after"][0].as_py()))


def _ways(group: pa.Table, above: pa.Table) -> pa.Table:
    """For each node of a block, its siblings up to the root of everything."""
    rows, levels = _block(group)
    ways = [siblings(levels, i) + _way(above) for i in range(len(rows))]
    texts = pa.list_(pa.string())
    return pa.table({"tree": rows["tree"], "place": rows["place"], "before": pa.array([[b for b, _ in w] for w in ways], texts),
                     "after": pa.array([[a for _, a in w] for w in ways], texts)})


def _proofs(group: pa.Table, above: pa.Table) -> pa.Table:
    """Proof, root and folded root of each leaf of a block."""
    rows, levels = _block(group)
    higher = _way(above)
    root, suffix = folded(levels[-1][0], higher), "".join(b + a for b, a in higher)
    ways = [siblings(levels, i) for i in range(len(rows))]
    changed = rows["changed"].to_pylist()
    return pa.table({
        "doc_id": rows["doc_id"], "leaf": rows["digest"], "subroot": pa.array([above["subroot"][0].as_py()] * len(rows)),
        "root": pa.array([root] * len(rows)),
        "proof_sha256": pa.array([digest("".join(b + a for b, a in way) + suffix) for way in ways]),
        "folded_root": pa.array([root if new is None else folded(new, way + higher) for new, way in zip(changed, ways)])})


def _blocks(nodes: DataFrame):
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK)).groupBy("tree", "block")


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """``nodes``, the roots of their blocks, the roots of these and so on, until each tree has one left."""
    levels = [nodes.select("tree", "place", "size", "digest")]
    while levels[-1].agg(F.max("size")).first()[0] > 1:
        levels.append(stored(_blocks(levels[-1]).applyInArrow(_root, NODE), "tree-nodes"))
    return levels


def _with_ways(nodes: DataFrame, ways: DataFrame):
    """The blocks of ``nodes``, each with the way from its root."""
    return _blocks(nodes).cogroup(ways.withColumnRenamed("place", "block").groupBy("tree", "block"))


def _descend(levels: list[DataFrame], ways: DataFrame) -> DataFrame:
    """The ways from the nodes of the lowest level, given those from the highest."""
    for nodes in reversed(levels[:-1]):
        ways = stored(_with_ways(nodes, ways).applyInArrow(
            _ways, "tree long, place long, before array<string>, after array<string>"), "tree-ways")
    return ways


def leaf_hash(parts: dict[str, Column]) -> Column:
    """SHA-256 of the values in order, each with its length in bytes before it and null as ``-``."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, parts.values())), 256)


def manifest(docs: DataFrame, changed_text: Column) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot`` (of its language), ``root``, ``proof_sha256``, ``folded_root`` and ``verified``.

    A leaf is the hash of ``doc_id``, ``source``, ``lang``, ``n_chars`` and
    ``text``. ``proof_sha256`` is the hash of all siblings on the way to the
    root. ``changed_text`` is the text as it is found now: ``folded_root`` is
    the root of the version with it in place of the original, and the document
    is ``verified`` if that is still the root.

    Leaves of a language ascend by ``doc_id``, null first; rows that repeat one
    ascend by their hash. The null language comes first. An empty table has an
    empty manifest. Other columns are left out.
    """
    parts = {c: F.col(c) for c in PARTS}
    changed = F.when(~changed_text.eqNullSafe(F.col("text")), leaf_hash(parts | {"text": changed_text}))
    leaves = docs.select("doc_id", "lang", leaf_hash(parts).alias("digest"), changed.alias("changed"))
    leaves = stored(assign_dense_ids(leaves, ["lang", "doc_id", "digest"], "at", start=0), "leaves")
    trees = leaves.groupBy("lang").agg(F.min("at").alias("start"), F.count(F.lit(1)).alias("size"))
    trees = stored(assign_dense_ids(trees.withColumnRenamed("lang", "name"), ["name"], "tree", start=0), "trees")
    kind = docs.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    verified = F.col("folded_root") == F.col("root")
    count = trees.count()
    if not count:
        return docs.sparkSession.createDataFrame([], result).withColumn("verified", verified)
    leaves = stored(leaves.join(trees, F.col("lang").eqNullSafe(F.col("name"))).select(
        "tree", (F.col("at") - F.col("start")).alias("place"), "size", "digest", "changed", "doc_id"), "placed-leaves")

    lower = _climb(leaves)
    subroots = lower[-1].select("tree", F.col("digest").alias("subroot"))
    upper = _climb(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
                                   F.lit(count).cast("long").alias("size"), F.col("subroot").alias("digest")))
    end = F.array().cast("array<string>")
    ways = _descend(upper, upper[-1].select("tree", "place", end.alias("before"), end.alias("after")))
    ways = ways.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "before", "after")
    ways = _descend(lower[1:], ways).join(subroots, "tree")
    return _with_ways(leaves, ways).applyInArrow(_proofs, result).withColumn("verified", verified)


def tampered_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A manifest of all documents, checked against a copy in which every third text has lost its capitals."""
    docs = documents(spark, folder)
    hit = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    return manifest(docs, F.when(hit, F.translate("text", UPPER, LOWER)).otherwise(F.col("text")))
