from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from corpus_rows import CLASHING, docs, words
from pyspark.sql import functions as F

from orderlens.llm.quality import _counted, counts, held_out, score_documents


def corpus(n: int = 600) -> list[tuple[int, str]]:
    """Plain texts, and in every third place texts full of signs or repeats."""
    return [(i, " ".join(words(i, 80)) if i % 3 else "$$$ ".join(words(i, 60)) if i % 2 else f"{words(i, 1)[0]} " * 90) for i in range(n)]


def test_held_out_documents_are_told_apart(spark):
    table = docs(spark, corpus(), CLASHING)
    labels = table.select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))
    scored = score_documents(table, labels).where(held_out(F.col("doc_id"))).select("doc_id", "score").collect()
    right = sum((r.score >= 0.3) == (r.doc_id % 3 > 0) for r in scored)
    assert len(scored) > 80 and right >= 0.95 * len(scored)
    # Labels of held-out documents make no difference.
    other = labels.withColumn("quality", F.when(held_out(F.col("doc_id")), 1 - F.col("quality")).otherwise(F.col("quality")))
    again = score_documents(table, other).where(held_out(F.col("doc_id"))).select("doc_id", "score").collect()
    assert {r.doc_id: round(r.score, 6) for r in again} == {r.doc_id: round(r.score, 6) for r in scored}


def test_odd_tables(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert score_documents(docs(spark, []), none).count() == 0
    assert {r.score for r in score_documents(docs(spark, [None, ""]), none).collect()} == {0.5}
    some = spark.createDataFrame([(0, 1), (1, None), (None, 0), (3, 0), (99, 1)], "doc_id long, quality int")
    got = score_documents(docs(spark, [(0, "good text"), (3, "bad"), (3, "bad"), (None, None), (4, "x" * 3_000_000)]), some).collect()
    assert len(got) == 5 and all(0 <= r.score <= 1 for r in got)


def test_counts_of_long_texts_are_learned_whole():
    text = "ab " * 200_000
    learned = np.frombuffer(zlib.decompress(_counted(pa.array([text]))[0].as_py()), "<u4")
    assert (learned == counts(text.encode())).all() and learned.max() > 65_535
