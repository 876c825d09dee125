"""A quality classifier that lets the most similar labelled documents vote.

Texts become counts of hashed three-byte sequences, and latent semantic
analysis of a labelled sample turns these into short vectors. Every document is
compared with all labelled vectors by exact cosine products, block by block,
and its nearest neighbours vote with a weight that grows with similarity.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.storage import documents, read_table

BUCKETS = 4096
RANKS = [0, 1, 2, 4, 8, 16, 32, 64]  # of the most frequent sequences, whose shares tell how repetitive a text is
RANK_WEIGHT = 8.0
BLOCK = 512
THRESHOLD = 0.3


def counts(text: bytes | None, piece: int = 1 << 20) -> np.ndarray:
    """How often each hashed three-byte sequence occurs in the whole text."""
    out = np.zeros(BUCKETS, np.int64)
    for low in range(0, len(text or b"") - 2, piece):
        b = np.frombuffer(text, np.uint8, min(piece + 2, len(text) - low), low).astype(np.uint32)
        h = b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA77) + b[2:] * np.uint32(0xC2B2AE3D)
        out += np.bincount(((h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(20), minlength=BUCKETS)
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _features(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float32)
    shares = -np.sort(-rows, axis=1)[:, RANKS] / np.maximum(rows.sum(axis=1, keepdims=True), 1)
    return np.hstack([_unit(np.log1p(rows)), np.log(shares + 1e-4)]).astype(np.float32)


@dataclass(frozen=True)
class Model:
    """Labelled documents as unit vectors in the latent space, and the way there."""

    mean: np.ndarray
    scale: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    votes: np.ndarray  # what each labelled document's vote counts
    neighbours: int = 15

    def place(self, rows: np.ndarray) -> np.ndarray:
        return _unit(_unit((_features(rows) - self.mean) * self.scale) @ self.axes)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The share of label 1 in the nearest neighbours' votes, weighted by the fourth power of the cosine."""
        if not len(self.labels):
            return np.full(len(rows), 0.5)
        near = self.place(rows) @ self.vectors.T
        k = min(self.neighbours, near.shape[1])
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, best, axis=1), 1e-6).astype(np.float64) ** 4 * self.votes[best]
        return np.clip((weight * self.labels[best]).sum(axis=1) / weight.sum(axis=1), 0.0, 1.0)


def latent_model(rows: np.ndarray, labels: np.ndarray, low_share: float, size: int = 64) -> Model:
    """The model of labelled rows of counts, by a seeded randomised decomposition.

    Works in single precision and in place, as it runs on Spark's driver.

    Votes count as if ``low_share`` of the rows had label 0.
    """
    if not len(rows):
        return Model(*(np.zeros(0, np.float32),) * 6)
    low = np.clip(np.mean(labels == 0), 1e-9, 1 - 1e-9)
    scaled = np.concatenate([_features(rows[i:i + BLOCK]) for i in range(0, len(rows), BLOCK)])
    mean = scaled.mean(axis=0)
    scaled -= mean
    scale = 1 / (np.sqrt(np.einsum("ij,ij->j", scaled, scaled) / len(rows)) + 1e-4)
    scale[BUCKETS:] *= RANK_WEIGHT
    scaled *= scale
    scaled /= np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-9)
    axes = np.random.default_rng(5).standard_normal((scaled.shape[1], min(size + 16, len(rows)))).astype(np.float32)
    for _ in range(5):
        axes = np.linalg.qr(scaled.T @ (scaled @ axes))[0]
    axes = axes @ np.linalg.svd(scaled @ axes, full_matrices=False)[2][:size].T
    return Model(mean, scale, axes, _unit(scaled @ axes), labels.astype(np.float64),
                 np.where(labels == 0, low_share / low, (1 - low_share) / (1 - low)))


def _counted(texts: pa.Array) -> pa.Array:
    """The counts of each text, compressed, as most of them are zero or small."""
    return pa.array([zlib.compress(counts(x).astype("<u4").tobytes(), 1) for x in texts.cast(pa.binary()).to_pylist()],
                    pa.binary())


def fit(docs: DataFrame, labels: DataFrame, sample: int = 4000, low_share: float = 0.3) -> Model:
    """Learn from at most ``sample`` labelled documents, ``low_share`` of them of label 0.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1); other labels don't count.
    Documents are picked by a hash of ``doc_id``. The sample bounds what reaches
    the driver and what is broadcast: 16 KB for each document there, 256 bytes here.
    """
    place = F.xxhash64("doc_id")
    low = int(sample * low_share)
    picked = [labels.where(F.col("label") == label).select("doc_id", "label").orderBy(place, "doc_id").limit(n)
              for label, n in ((0, low), (1, sample - low))]
    picked = picked[0].unionByName(picked[1]).dropDuplicates(["doc_id"])
    rows = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .select("doc_id", "label", F.arrow_udf(_counted, "binary")("text").alias("counts")).collect())
    rows.sort(key=lambda r: (r["doc_id"], bytes(r["counts"])))
    table = np.empty((len(rows), BUCKETS), np.uint32)
    for at, row in enumerate(rows):
        table[at] = np.frombuffer(zlib.decompress(row["counts"]), "<u4")
    return latent_model(table, np.array([r["label"] for r in rows]), low_share)


def quality_score(spark: SparkSession, model: Model) -> Column:
    """The score of column ``text``, from 0 to 1; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            out = []
            for low in range(0, len(batch), BLOCK):
                rows = np.array([counts(x) for x in batch.slice(low, BLOCK).cast(pa.binary()).to_pylist()])
                out.append(shared.value.score(rows))
            yield pa.array(np.concatenate(out) if out else [], pa.float64())

    return score("text")


def held_out(doc_id: Column) -> Column:
    """One document in five, never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``score``, learned from the documents in ``labels`` that are not held out.

    A null or empty text gets the score of its nearest neighbours like any
    other. Without labelled documents all scores are 0.5. ``score`` replaces a
    column of that name.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").where(~held_out(F.col("doc_id")))
    model = fit(docs, known.select("doc_id", F.col("quality").alias("label")))
    return docs.withColumn("score", quality_score(docs.sparkSession, model))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, and whether it is good enough to keep."""
    scored = score_documents(documents(spark, folder).select("doc_id", "text"), read_table(spark, folder, "labels"))
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
