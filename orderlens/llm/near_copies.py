"""Near duplicates by the share of word shingles that two texts have in common.

Each document's set of shingles is sketched by rounds of hashed bin placement:
in a round every shingle falls into one bin with a random value, a bin keeps
its smallest, and rounds follow until all bins are filled; after as many rounds
as there are bins, round i fills bin i, so none can stay empty. Large sets need
one or two rounds, where a hash function for each coordinate would need as many
passes as there are coordinates. Documents that agree in a whole band of
coordinates meet in a bucket, and every link is confirmed on the full sets.

A bucket doesn't compare all its pairs. First every member is compared with one
centre, and those that stay outside the largest component with others from it.
Where that leaves a bucket in several components, links between its members may
still be missing. They are found by rare shingles: with shingles in
one order, rarest first, two similar sets share one of the first few of each. A
passage that many otherwise unrelated documents hold is frequent and comes last,
so it brings none of them together. Where texts are little more than such a
passage, the number of rarer shingles before it tells which of them have too much
of their own to be similar. All links that could join components are
tried, while the work grows in proportion to the documents, for a large group of
near copies as well.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.components import components, pairs_across, smallest_members
from orderlens.llm.storage import documents, stored
from orderlens.llm.words import SEEDS, mixed, portions, shingle_sets

BANDS, BAND_ROWS = 24, 4  # a pair of similarity 0.8 misses all bands once in 300,000 times
BITMAP_WORDS = 32  # of 64 bits
EMPTY = np.iinfo(np.uint64).max


def sketches(sets: list[np.ndarray], bins: int = BANDS * BAND_ROWS) -> np.ndarray:
    """One row of ``bins`` coordinates for each set; those without shingles stay ``EMPTY``."""
    out = np.full((len(sets), bins), EMPTY)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    shingles = np.concatenate([*sets, np.zeros(0, np.uint64)])
    for turn in range(2 * bins):
        if not len(shingles):
            break
        hashed = mixed(shingles + np.uint64(int(SEEDS[0]) * (turn + 1) % 2**64))
        place = ((hashed >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64) if turn < bins else turn - bins
        value = np.uint64(turn << 32) | (hashed & np.uint64(0xFFFFFFFF))
        np.minimum.at(out.reshape(-1), owner * bins + place, value)  # earlier rounds have smaller values
        unfilled = (out == EMPTY).any(axis=1)[owner]
        shingles, owner = shingles[unfilled], owner[unfilled]
    return out


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One hash for each band of coordinates, different between bands."""
    rows = sketch.reshape(len(sketch), BANDS, BAND_ROWS)
    return mixed((rows * SEEDS[:BAND_ROWS]).sum(axis=2, dtype=np.uint64) + SEEDS[BAND_ROWS:BAND_ROWS + BANDS])


def bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, the bits hit by an odd number of its shingles."""
    bits = 64 * BITMAP_WORDS
    rows = [np.packbits(np.bincount((x % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).view(np.uint64) for x in sets]
    return np.array(rows, np.uint64).reshape(len(sets), BITMAP_WORDS)


def _lists(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, rows.reshape(-1).view(np.int64))


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[slice, list[np.ndarray], list[bytes | None]]]:
    """Portions of a batch: its rows, their shingle sets, and a 128-bit name for each set, null for none."""
    texts = batch["text"].cast(pa.binary())
    for part in portions([len(x.as_buffer() or b"") if x.is_valid else 0 for x in texts]):
        sets = shingle_sets(texts[part.start:part.stop].to_pylist(), size)
        yield part, sets, [hashlib.blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None for x in sets]


def _sketched(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, sets, names in _sets(batch, size):
                keys = band_keys(sketches(sets))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][part.start:part.stop], pa.array([len(x) for x in sets], pa.int64()),
                     pa.array(names, pa.binary()), _lists(keys)], ["doc_id", "n_shingles", "node", "bands"])
    return run


def _full(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets, names in _sets(batch, size):
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.binary()), pa.ListArray.from_arrays(ends, np.concatenate(sets).view(np.int64)),
                     _lists(bitmaps(sets))], ["node", "shingles", "bitmap"])
    return run


def _can_link(a: Column, b: Column, percent: int) -> Column:
    """Whether bitmaps and sizes allow the similarity: sets differ in at least as many shingles as bitmaps do in bits."""
    apart = reduce(add, (F.bit_count(a["bitmap"][i].bitwiseXOR(b["bitmap"][i])) for i in range(BITMAP_WORDS)))
    total = a["size"] + b["size"]
    return (100 * F.least(a["size"], b["size"]) >= percent * F.greatest(a["size"], b["size"])) & (
        (100 + percent) * apart <= (100 - percent) * total)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough."""
    first = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    return (pairs.join(second, "b").join(first, "a")
            .select("a", "b", common.alias("common"), (F.size("left") + F.size("right") - common).alias("union"))
            .where(100 * F.col("common") >= percent * F.col("union")).select("a", "b"))


def _other_centres(labelled: DataFrame) -> DataFrame:
    """Each bucket's nodes outside its largest component, ``b``, with a node inside it, ``a``, that varies by bucket."""
    parts = labelled.groupBy("bucket", "label").agg(
        F.count(F.lit(1)).alias("nodes"), F.min_by("node", F.xxhash64("node", "bucket")).alias("a"))
    largest = parts.groupBy("bucket").agg(F.max_by(F.struct("label", "a"), F.struct("nodes", "label")).alias("largest"))
    return labelled.join(largest, "bucket").where("label <> largest.label").select("largest.a", F.col("node").alias("b"))


def _reaches(size: Column, before: Column, other: Column, percent: int) -> Column:
    """Whether a set can be similar to one of size ``other`` if its first ``before`` shingles aren't shared."""
    return (100 + percent) * (size - before) >= percent * (size + other)


def _rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """``node``, ``shingle`` and ``before``, one row for each of a set's rarest shingles.

    Of two sets that are similar enough, each lacks at most ``100 - percent``
    of 100 shingles of the other, so one more than these must include a shared
    one. Shingles that no other set holds are the rarest and meet nothing;
    sets with enough of them have no row. ``before`` counts the set's rarer
    shingles. At the first one that two sets share they share none of those, so
    a row goes if that leaves too little for even the smallest holder.
    """
    own = sets.select("node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    shared = own.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    held = own.join(shared, "shingle").groupBy("node", "size").agg(
        F.array_sort(F.collect_list(F.struct("holders", "shingle"))).alias("held"))
    alone = F.col("size") - F.size("held")
    needed = F.floor(F.col("size") * (100 - percent) / 100).cast("int") + 1 - alone
    rare = stored(held.withColumn("alone", alone).withColumn("needed", needed).where("needed > 0").select(
        "node", "size", "alone", F.posexplode(F.slice("held", 1, F.col("needed"))["shingle"]).alias("place", "shingle"))
        .select("node", "size", "shingle", (F.col("alone") + F.col("place")).cast("long").alias("before")), "rare")
    least = rare.groupBy("shingle").agg(F.min("size").alias("least"))
    return rare.join(least, "shingle").where(_reaches(F.col("size"), F.col("before"), F.col("least"), percent)).select(
        "node", "shingle", "before")


def near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Documents are linked when the intersection of their sets of shingles is at
    least ``percent`` of the union. ``component_id`` is the smallest ``doc_id``
    that links lead to, and only that document is kept. Upper-case A-Z count as
    lower case; a text with fewer words than a shingle is one shingle. Null
    texts and those without words are linked with nothing. Rows with equal sets
    are one node, so repeated rows share a component; those that repeat its
    smallest ``doc_id`` are all kept. A null ``doc_id`` ranks above all others.
    Other columns are left out.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    marks = stored(docs.mapInArrow(
        _sketched(shingle_words), f"doc_id {kind}, n_shingles long, node binary, bands array<long>"), "sketches")
    nodes = stored(marks.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_doc"), F.first("bands").alias("bands")), "nodes")

    places = nodes.select("node", F.explode("bands").alias("bucket"))
    centres = stored(places.groupBy("bucket").agg(F.min("node").alias("centre"), F.count(F.lit(1)).alias("members"))
                     .where("members > 1").drop("members"), "buckets")
    members = stored(places.join(centres, "bucket"), "members")
    wanted = stored(members.select("node").distinct().join(nodes, "node").select(F.col("first_doc").alias("wanted")), "wanted")
    sets = stored(docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["wanted"]), "semi")
                  .mapInArrow(_full(shingle_words), "node binary, shingles array<long>, bitmap array<long>")
                  .where("node is not null").dropDuplicates(["node"]), "sets")
    outlines = stored(sets.select("node", F.size("shingles").cast("long").alias("size"), "bitmap"), "outlines")

    def outlined(name: str) -> DataFrame:
        return outlines.select(F.col("node").alias(name), F.struct("size", "bitmap").alias(f"{name}_set"))

    def likely(pairs: DataFrame) -> DataFrame:
        both = pairs.distinct().join(outlined("b"), "b").join(outlined("a"), "a")
        return both.where(_can_link(F.col("a_set"), F.col("b_set"), percent)).select("a", "b")

    def with_labels(labels: DataFrame) -> DataFrame:
        return members.join(labels, "node", "left").select("bucket", "node", F.coalesce("label", "node").alias("label"))

    to_centre = members.where("node <> centre").select(F.col("centre").alias("a"), F.col("node").alias("b"))
    labels = stored(components(_linked(likely(to_centre), sets, percent)), "labels")
    nearer = _linked(likely(_other_centres(with_labels(labels))), sets, percent)
    labels = stored(components(labels.select(F.col("node").alias("a"), F.col("label").alias("b")).unionByName(nearer)), "labels")

    labelled = with_labels(labels)
    divided = labelled.groupBy("bucket").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least <> most")
    loose = stored(labelled.join(divided, "bucket", "semi").select("node", "label").distinct(), "loose")
    rare = _rare_shingles(sets.join(loose, "node", "semi"), percent).join(loose, "node").join(outlines, "node")

    def fits(x: Column, y: Column) -> Column:
        return (_reaches(x["size"], x["before"], y["size"], percent) & _reaches(y["size"], y["before"], x["size"], percent)
                & _can_link(x, y, percent))

    pairs = pairs_across(rare, "shingle", fits)
    more = _linked(stored(pairs, "pairs"), sets, percent)
    joined = components(labels.select(F.col("node").alias("a"), F.col("label").alias("b")).unionByName(more))
    ids = smallest_members(nodes, joined)
    own = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component"))
    return (marks.join(ids, "node", "left").withColumn("component_id", own)
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their runs of four words, directly or through others."""
    return near_copies(documents(spark, folder), shingle_words=4)
