"""Benchmark passages in training documents, found with a positional inverted index.

Each window of consecutive benchmark words is looked up by its rarest word.
Two passes read the documents: the first counts how often benchmark words
occur in them, the second stores the postings of each window's rarest word. A
posting also carries the words around it. The list of the next rarest word is
therefore intersected in place, by looking for that word among the neighbours,
and so are those of all others at their offsets, for what is left. Lists of
frequent words are never built or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import documents, read_table, stored
from orderlens.llm.words import NO_LETTERS, portions, word_hashes

WINDOW = 10
SLOT_BITS, BLOCK_BITS = 24, 15  # a filter of 2 MB, sent in bitmaps of 4 KB


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Portions of rows with the hashes of their words and the number of words of each row."""
    for batch in batches:
        texts = batch["text"].cast(pa.binary())
        for part in portions([len(x.as_buffer() or b"") if x.is_valid else 0 for x in texts]):
            rows = batch.slice(part.start, part.stop - part.start)
            yield rows, *word_hashes(texts[part.start:part.stop].to_pylist(), NO_LETTERS)


def benchmark_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """``item_id``, ``window`` and ``words`` for every run of ``size`` words; a shorter item is one window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words, counts in _hashed(batches):
            starts = np.cumsum(counts) - counts
            spans = [(i, a + j, min(n, size)) for i, (a, n) in enumerate(zip(starts.tolist(), counts.tolist()))
                     for j in range(max(n - size + 1, n > 0))]
            runs = [words[a:a + n].view(np.int64) for _, a, n in spans]
            yield pa.RecordBatch.from_arrays([rows["item_id"].take(pa.array([i for i, _, _ in spans], pa.int64())),
                                              pa.array(runs, pa.list_(pa.int64()))], ["item_id", "words"])

    kind = items.schema["item_id"].dataType.simpleString()
    found = items.select("item_id", "text").mapInArrow(run, f"item_id {kind}, words array<long>").distinct()
    return stored(found.select("item_id", F.xxhash64("words").alias("window"), "words"), "windows")


def term_filter(terms: DataFrame) -> np.ndarray:
    """One bit for the last bits of each ``term``; 2 MB however many terms there are."""
    slot = F.col("term").bitwiseAND(F.lit(2**SLOT_BITS - 1))
    blocks = terms.groupBy(F.shiftright(slot, BLOCK_BITS).alias("block")).agg(
        F.bitmap_construct_agg(slot.bitwiseAND(F.lit(2**BLOCK_BITS - 1))).alias("bits")).collect()
    out = np.zeros((2 ** (SLOT_BITS - BLOCK_BITS), 2 ** (BLOCK_BITS - 3)), np.uint8)
    for row in blocks:
        out[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return out.reshape(-1)


def _listed(words: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Positions of the words that the filter may hold."""
    slot = words & np.uint64(2**SLOT_BITS - 1)
    return np.flatnonzero((bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1)


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``term`` and ``hits``, how often it occurs in all documents, for terms that do."""
    bits = docs.sparkSession.sparkContext.broadcast(term_filter(terms))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, _ in _hashed(batches):
            term, hits = np.unique(words[_listed(words, bits.value)].view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(hits)], ["term", "hits"])

    found = docs.select("text").mapInArrow(run, "term long, hits long").groupBy("term").agg(F.sum("hits").alias("hits"))
    return found.join(terms, "term", "semi")


def build_index(docs: DataFrame, terms: DataFrame, reach: int = WINDOW - 1) -> DataFrame:
    """``doc_id``, ``n_words`` and ``postings`` of the given terms for every document.

    A posting has the ``term``, its position ``at`` and the words ``around``
    it, ``reach`` on each side, 0 beyond the document's ends. A few other terms
    may be listed too.
    """
    bits = docs.sparkSession.sparkContext.broadcast(term_filter(terms))
    near = np.arange(-reach, reach + 1)
    posting = pa.struct([("term", pa.int64()), ("at", pa.int32()), ("around", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words, counts in _hashed(batches):
            ends = np.cumsum(counts)
            at = _listed(words, bits.value)
            row = np.searchsorted(ends, at, side="right")
            first = (ends - counts)[row]
            places = at[:, None] + near
            inside = (places >= first[:, None]) & (places < ends[row][:, None])
            around = np.where(inside, words[np.clip(places, 0, max(len(words) - 1, 0))] if len(words) else 0, 0)
            offsets = np.arange(len(at) + 1, dtype=np.int32) * len(near)
            lists = pa.StructArray.from_arrays(
                [pa.array(words[at].view(np.int64)), pa.array((at - first).astype(np.int32)),
                 pa.ListArray.from_arrays(offsets, around.astype(np.uint64).reshape(-1).view(np.int64))], fields=list(posting))
            cuts = np.searchsorted(row, np.arange(len(counts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(counts), pa.ListArray.from_arrays(cuts, lists)],
                                             ["doc_id", "n_words", "postings"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return stored(docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words long, postings array<struct<term:long,at:int,around:array<long>>>"), "postings")


def rarest_terms(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """``window``, its rarest ``term``, that word's ``offset``, and the ``next`` rarest term.

    Windows with a word that no document has are left out.
    """
    words = windows.select("window", F.size("words").alias("size"), F.posexplode("words").alias("offset", "term")).distinct()
    ranked = (words.join(counts, "term").groupBy("window", "size")
              .agg(F.sort_array(F.collect_list(F.struct("hits", "offset", "term"))).alias("terms"))
              .where(F.size("terms") == F.col("size")))
    first = F.col("terms")[0]
    return ranked.select("window", first["term"].alias("term"), first["offset"].alias("offset"),
                         F.element_at("terms", F.least("size", F.lit(2)))["term"].alias("next"))


def find_matches(index: DataFrame, windows: DataFrame, rarest: DataFrame, reach: int = WINDOW - 1) -> DataFrame:
    """Where windows occur: ``doc_id``, ``window``, ``start``, ``size`` and ``exact``.

    Exact matches are the whole phrase. The others are proximity matches: all
    words of the window stand within ``reach`` words of its rarest one, in any
    order or with others between them.
    """
    postings = index.select("doc_id", F.explode("postings").alias("posting")).select("doc_id", "posting.*")
    places = postings.join(rarest, "term").where(F.array_contains("around", F.col("next")))
    words = windows.select("window", "words").dropDuplicates(["window"])
    phrase = F.slice("around", reach + 1 - F.col("offset"), F.size("words"))
    return (places.join(words, "window")
            .select("doc_id", "window", (F.col("at") - F.col("offset")).alias("start"), F.size("words").alias("size"),
                    (phrase == F.col("words")).alias("exact"),
                    (F.size(F.array_except("words", "around")) == 0).alias("near"))
            .where("exact or near").drop("near"))


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How much of each document stands in benchmark items, and in which.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of
    a window), ``item_ids`` (as sorted strings) and ``n_nearby`` (proximity
    matches that are no phrase). Texts without words have no hits, nor do
    benchmark items without words; items without an id count in ``n_hit``
    only. Rows that repeat a ``doc_id`` are judged by the matches of all of
    them. Other columns are left out.
    """
    windows = benchmark_windows(items)
    terms = stored(windows.select(F.explode("words").alias("term")).distinct(), "terms")
    rarest = stored(rarest_terms(windows, term_counts(docs, terms)), "rarest")
    index = build_index(docs, rarest.select("term").distinct())
    matches = stored(find_matches(index, windows, rarest), "matches")

    exact = matches.where("exact")
    order = Window.partitionBy("doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("size")
    hits = (exact.select("doc_id", "start", "size").distinct()
            .withColumn("from", F.greatest("start", F.coalesce(F.max(end).over(order), F.lit(0))))
            .groupBy("doc_id").agg(F.sum(F.greatest(end - F.col("from"), F.lit(0))).cast("long").alias("n_hit")))
    named = (exact.select("doc_id", "window").distinct().join(windows.select("window", "item_id"), "window")
             .groupBy("doc_id").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    nearby = matches.where("not exact").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_nearby"))
    out = index.select("doc_id", "n_words")
    for part, column, other in ((hits, "n_hit", F.lit(0)), (named, "item_ids", F.array().cast("array<string>")),
                                (nearby, "n_nearby", F.lit(0))):
        part = stored(part.withColumnRenamed("doc_id", "of"), "hits")
        out = out.join(part, F.col("doc_id").eqNullSafe(F.col("of")), "left").drop("of").withColumn(
            column, F.coalesce(column, other))
    return out


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's overlap with the benchmark, in words and items."""
    found = contamination(documents(spark, folder), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "n_nearby")
