"""Near duplicates by fingerprints of 64 bits that differ in few of them.

A text's fingerprint has a bit set where most of its shingles' hashes have it
set, so texts that share most shingles differ in few bits. Pairs meet in the
middle: every fingerprint emits all variants with up to half the radius of its
bits flipped, and two fingerprints within the radius have a variant in common.
An odd radius leaves one differing bit over. For it, the bits are dealt into
three blocks, and each block in turn is left out of the variants: leaving out
one that holds a differing bit brings the others within reach.

Fingerprints that share a variant are compared bit by bit. Each is first
compared with the smallest one there; only where this leaves several components
are other pairs tried.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.components import components, pairs_across, smallest_members
from orderlens.llm.storage import documents, stored
from orderlens.llm.words import BLANKS

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
PORTION = 1 << 16  # shingles hashed at once
BYTE_PLACES = 256 * np.arange(8)
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)).reshape(256, 8).astype(np.int64)


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text's runs of ``size`` words, A-Z in lower case and repeats counted.

    A text with fewer words is one run; without words the fingerprint is zero.
    """
    words = text.translate(BLANKS).split()
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    runs = max(len(words) - size + 1, min(len(words), 1))
    last = ends[len(ends) - runs:]
    first = np.concatenate([[0], ends[:runs - 1] + 1]) if runs else last
    digest, counts = xxhash.xxh64_digest, np.zeros((8, 256), np.int64)
    for low in range(0, runs, PORTION):
        hashes = b"".join([digest(joined[a:b], SEED)
                           for a, b in zip(first[low:low + PORTION].tolist(), last[low:low + PORTION].tolist())])
        places = np.frombuffer(hashes, np.uint8).reshape(-1, 8) + BYTE_PLACES
        counts += np.bincount(places.reshape(-1), minlength=2048).reshape(8, 256)
    return int.from_bytes(np.packbits(2 * (counts @ BITS_OF_BYTE) > runs).tobytes())


def _fingerprints(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x.as_buffer().to_pybytes() if x.is_valid else b"", size)
                              for x in batch["text"].cast(pa.binary())], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "node"])
    return run


def variants(node: Column, radius: int) -> Column:
    """Keys of which any two numbers that differ in at most ``radius`` bits share one."""
    blocks = [range(0, 21), range(21, 42), range(42, 64)] if radius % 2 else [range(0)]
    keys = []
    for block in blocks:
        kept = [i for i in range(64) if i not in block]
        mask = sum(1 << i for i in kept)
        keys += [(mask, sum(1 << i for i in flips)) for n in range(radius // 2 + 1) for flips in combinations(kept, n)]
    signed = np.array(keys, np.uint64).view(np.int64).tolist()
    table = F.array(*(F.struct(F.lit(mask).alias("mask"), F.lit(flips).alias("flips")) for mask, flips in signed))
    return F.transform(table, lambda k: node.bitwiseAND(k["mask"]).bitwiseXOR(k["flips"]))


def similar_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` for each document.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest ``doc_id`` that links lead to. Null
    texts and those without words have fingerprint zero and are linked like any
    other. Rows with equal fingerprints are one node. A null ``doc_id`` ranks
    above all others. Other columns are left out.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    marks = stored(docs.mapInArrow(_fingerprints(shingle_words), f"doc_id {kind}, node long"), "fingerprints")
    nodes = stored(marks.groupBy("node").agg(F.min("doc_id").alias("first_doc")), "nodes")

    def close(a: Column, b: Column) -> Column:
        return F.bit_count(a.bitwiseXOR(b)) <= radius

    # Both uses below read the same shuffled rows.
    places = nodes.select("node", F.explode(variants(F.col("node"), radius)).alias("variant")).repartition("variant")
    centres = places.groupBy("variant").agg(F.min("node").alias("centre"), F.max("node").alias("other")).where("centre <> other")
    members = stored(places.join(centres.drop("other"), "variant"), "members")
    links = members.select(F.col("centre").alias("a"), F.col("node").alias("b")).where(
        (F.col("a") != F.col("b")) & close(F.col("a"), F.col("b")))
    labels = stored(components(links), "labels")
    labelled = members.join(labels, "node", "left").select("variant", "node", F.coalesce("label", "node").alias("label"))
    more = pairs_across(labelled, "variant", lambda x, y: close(x["node"], y["node"]))
    joined = components(labels.select(F.col("node").alias("a"), F.col("label").alias("b")).unionByName(more))
    ids = smallest_members(nodes, joined)
    return marks.join(ids, "node").select("doc_id", F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
                                          F.col("component").alias("component_id"))


def similar_fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most three of 64 bits, directly or through others."""
    return similar_fingerprints(documents(spark, folder))
