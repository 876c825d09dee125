from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from orderlens.llm.hard_negatives import Columns, embedding_negatives, hard_negatives

SCHEMA = "vec_id long, label int, vector array<long>, rank string"


def brute_force(rows, is_anchor):
    """Every anchor compared with every row."""
    rows = [r[:3] for r in rows if None not in r[:3] and r[2] and None not in r[2]]
    out = []
    for anchor, label, vector in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in rows if i != anchor and len(v) == len(vector))
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(i, -s) for s, i, other in scored if other != label and 30 * -score <= 100 * -s <= 90 * -score]
            out += [(anchor, positive, rank, i, -score, s) for rank, (i, s) in enumerate(fits[:10], 1)]
    return sorted(out)


def test_negatives_match_comparing_all_rows(spark):
    rng, rows = random.Random(1), []
    for i in range(400):
        near = i % 4
        rows.append((i, rng.choice([0, 0, 0, 1, 2]), [rng.randrange(-9, 10) + 6 * (d % 4 == near) for d in range(20)], "x"))
    rows += [(400, None, [1] * 20, "x"), (410, 1, None, "x"), (420, 1, [None] * 20, "x"), (430, 1, [], "x"), (440, 2, [3, 4], "x"),
             (450, 0, [0] * 20, "x")]
    rows += [(500 + i, 1, rows[0][2], "x") for i in range(15)]  # ties
    frame = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = hard_negatives(frame, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, lambda i: i % 10 == 0)


def test_odd_tables(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    twice = [(1, 0, [5, 5], ""), (1, 0, [5, 5], ""), (2, 0, [4, 4], ""), (3, 1, [3, 3], ""), (3, 1, [3, 3], "")]
    got = hard_negatives(spark.createDataFrame(twice, SCHEMA), F.col("vec_id") == 1).collect()
    assert sorted(map(tuple, got)) == [(1, 2, 1, 3, 40, 30), (1, 2, 2, 3, 40, 30)]


def test_scan_keeps_every_row_in_the_window():
    rng = np.random.default_rng(5)
    vectors, anchor = rng.integers(-90, 90, (3000, 64)), rng.integers(-90, 90, 64)
    columns = Columns(np.arange(3000), np.zeros(3000, np.int64), vectors)
    exact = vectors @ anchor
    low, high = np.percentile(exact, [99, 99.5]).astype(int).tolist()
    at, scores = columns.scan(anchor, np.ones(3000, bool), [(low, high)])
    assert (scores == exact[columns.ids[at]]).all() and len(at) < 300
    assert set(columns.ids[at]) >= set(np.flatnonzero((exact >= low) & (exact <= high)))


def test_query_scales_components_and_moves_labels(spark, tmp_path):
    rng = random.Random(2)
    rows = [(i, [rng.uniform(-1, 1) + (i % 3 == 0) for _ in range(8)], rng.randrange(10)) for i in range(1, 301)]
    bad = [(700, [math.nan] * 8, 1), (800, [math.inf] * 8, 1), (900, None, 1), (1000, [0.5] * 8, None), (1100, [None] * 8, 1)]
    spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    exact = [(i, (label + 1) % 10 if i % 7 == 0 else label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, label in rows]
    got = sorted(map(tuple, embedding_negatives(spark, str(tmp_path)).collect()))
    assert got and got == brute_force(exact, lambda i: i % 100 == 0)
