"""Hard negatives for contrastive training: rows of another label that an anchor finds nearly as similar as its positives.

Scores are inner products. They are searched vertically: vectors lie in columns,
one for each dimension, and each anchor reads the columns in descending order of
its own components, as the first ones decide most of a score. After every few
columns, the least and greatest contribution of those still unread bound each
row's score, and rows that can't reach a wanted window leave the bitmap of
candidates. The few that remain are scored exactly.

Anchors are a set of queries against all rows. They are taken in portions of
bounded size; for each one the table is read twice, first for the positives,
then for the negatives between the bounds that the positives set. Tasks pass on
only their best rows for each anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import read_table, stored

STEP = 8  # columns read between two looks at the bounds
PORTION = 2048  # anchors searched for at once
ROWS = 8192  # rows that a bitmap covers
NO_SCORE = np.iinfo(np.int64).min

Windows = list[tuple[int, int]]  # least and greatest score wanted


class Columns:
    """Vectors of one length by column, with the least and greatest value of each."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.lexsort((ids, labels))
        self.ids, self.labels = ids[order], labels[order]
        self.values = np.ascontiguousarray(vectors[order].T)
        self.least, self.most = self.values.min(axis=1), self.values.max(axis=1)

    def scan(self, anchor: np.ndarray, candidates: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
        """Positions and exact scores of candidates (a bitmap of the rows) whose score may lie in a window."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.least, anchor * self.most])[:, order]
        rest = np.concatenate([np.cumsum(np.sort(ends, axis=0)[:, ::-1], axis=1)[:, ::-1], [[0], [0]]], axis=1)
        low, high = min(a for a, _ in windows), max(b for _, b in windows)
        at, values = np.flatnonzero(candidates), self.values
        score = np.zeros(len(at), np.int64)
        inside = slice(at[0], at[-1] + 1) if len(at) and at[-1] - at[0] + 1 == len(at) else at  # no copy for a run of rows
        for first in range(0, len(order), STEP):
            for column in order[first:first + STEP]:
                score += anchor[column] * values[column, inside]
            least, most = rest[:, min(first + STEP, len(order))]
            alive = (score + most >= low) & (score + least <= high)
            if 4 * np.count_nonzero(alive) < 3 * len(alive):
                at, score = at[alive], score[alive]
                inside = at
        return at, score


def _columns(batch: pa.RecordBatch) -> Iterator[Columns]:
    """The batch by column, in one piece for each length of vectors."""
    for start in range(0, len(batch), ROWS):
        part = batch.slice(start, ROWS)
        vectors = part["vector"]
        sizes = np.diff(vectors.offsets.to_numpy())
        flat, ids, labels = vectors.flatten().to_numpy(), part["vec_id"].to_numpy(), part["label"].to_numpy()
        for size in np.unique(sizes[sizes > 0]).tolist():
            here = sizes == size
            yield Columns(ids[here], labels[here], flat[np.repeat(here, sizes)].reshape(-1, size))


def _best(ids: np.ndarray, scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``most`` by descending score, then by id."""
    if len(scores) > most:
        ahead = scores >= np.partition(scores, -most)[-most]
        ids, scores = ids[ahead], scores[ahead]
    order = np.lexsort((ids, -scores))[:most]
    return ids[order], scores[order]


def _search(anchors: list[tuple], same_label: bool, most: int):
    """For each anchor and window, the best rows of a task.

    ``anchors`` has the id, label, vector and windows of each, and a number that names each window.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for columns in _columns(batch):
                for anchor, label, vector, windows in anchors:
                    if len(vector) != len(columns.values):
                        continue
                    candidates = (columns.labels == label) == same_label
                    if same_label:
                        candidates &= columns.ids != anchor
                    # A full window rises to the score of its last row.
                    known = [found.get((anchor, name), ((), ())) for name, _, _ in windows]
                    wanted = [(max(a, int(s[-1])) if len(s) == most else a, b) for (_, a, b), (_, s) in zip(windows, known)]
                    at, scores = columns.scan(vector, candidates, wanted)
                    for (name, _, _), (low, high), (ids, old) in zip(windows, wanted, known):
                        here = (scores >= low) & (scores <= high)
                        if here.any():
                            both = np.append(ids, columns.ids[at[here]]).astype(np.int64), np.append(old, scores[here]).astype(np.int64)
                            found[anchor, name] = _best(*both, most)
        for (anchor, name), (ids, scores) in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([anchor] * len(ids), pa.int64()), pa.array([name] * len(ids), pa.int64()),
                 pa.array(ids), pa.array(scores)], ["anchor_id", "window", "vec_id", "score"])
    return run


def _ranked(rows: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "window").orderBy(F.col("score").desc(), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``, an array of whole
    numbers; rows with a null in any of them take no part, nor do empty vectors.
    Anchors are the rows where ``is_anchor`` holds. An anchor's positives are
    its ``positives`` best rows of the same label. For each of them, the
    negatives are the best rows of other labels whose score is between
    ``low_percent`` and ``high_percent`` of the positive's. Equal scores rank by
    ``vec_id``. Vectors of different length are never compared. Of rows that
    repeat a ``vec_id``, each can be found, and one of them, the least by label
    and vector, is the anchor; none of them is its positive. Scores must fit in
    64 bits.
    """
    spark = vectors.sparkSession
    rows = stored(vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>"),
                                 F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
                  .where("vec_id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)"),
                  "vectors")
    queries = rows.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("own"))
    queries = stored(queries.select("vec_id", "own.*"), "anchors")
    portions = max(1, -(-queries.count() // PORTION))
    table, out = rows.select("vec_id", "label", "vector"), []
    kind = "anchor_id long, window long, vec_id long, score long"

    for portion in range(portions):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(portions)) == portion).collect()
        anchors = [(r["vec_id"], r["label"], np.array(r["vector"], np.int64)) for r in own]
        everything: list[tuple] = [(0, NO_SCORE // 2, -(NO_SCORE // 2))]
        first = stored(_ranked(table.mapInArrow(_search([(*a, everything) for a in anchors], True, positives), kind), positives),
                       "positives")
        windows: dict[int, Windows] = {}
        for r in first.collect():  # at most ``positives`` for each anchor of the portion
            low, high = -(-low_percent * r["score"] // 100), high_percent * r["score"] // 100
            if low <= high:
                windows.setdefault(r["anchor_id"], []).append((r["rank"], low, high))
        wanted = [(*a, windows[a[0]]) for a in anchors if a[0] in windows]
        second = _ranked(table.mapInArrow(_search(wanted, False, negatives), kind), negatives)
        chosen = first.select("anchor_id", F.col("rank").cast("long").alias("window"), F.col("vec_id").alias("positive_id"),
                              F.col("score").alias("positive_score"))
        out.append(stored(second.join(chosen, ["anchor_id", "window"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")), "negatives"))
    return reduce(DataFrame.unionByName, out)


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth row of ``embeddings``, against all rows.

    Components are scaled to whole numbers, so that scores are exact. Every
    seventh row moves on to the next of the ten labels first.
    """
    rows = read_table(spark, folder, "embeddings")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = rows.where(usable).select("vec_id", label.alias("label"), F.transform(
        "embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"))
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0)
