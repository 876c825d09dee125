from __future__ import annotations

import pytest
from corpus_rows import words

from orderlens.llm.mixing import cycled_weights, mix, water_fill

ROWS = "doc_id long, text string, source string, size string, slice string"


def corpus(spark, rows):
    return spark.createDataFrame([(*r, "x", "x") for r in rows], ROWS).repartition(3)


def brute_force(sizes, weights, budget, epochs):
    """Clamp one source after another until none is above its limit."""
    target, open_ = {}, dict(weights)
    while open_:
        rest = budget - sum(target.values())
        level = rest / sum(open_.values())
        over = [s for s in open_ if open_[s] * level >= epochs * sizes[s]]
        if not over:
            return target | {s: w * level for s, w in open_.items()}
        for s in over:
            target[s] = epochs * sizes[s]
            del open_[s]
    return target


def test_water_filling_matches_clamping_by_hand(spark):
    sizes, weights = {"a": 10, "b": 1000, "c": 5, "d": 400, "e": 0}, {"a": 5.0, "b": 1.0, "c": 1.0, "d": 2.0, "e": 3.0}
    table = spark.createDataFrame([(s, n, weights[s]) for s, n in sizes.items()], "source string, source_size long, weight double")
    for budget in (None, 100.0, 4000.0, 10_000.0):
        got = {r.source: r.target for r in water_fill(table, budget).collect()}
        assert got == pytest.approx(brute_force(sizes, weights, budget or sum(sizes.values()), 3))


def test_taken_words_come_near_the_targets_and_reruns_agree(spark):
    rows = [(i, " ".join(words(i, 20 + i % 60)), f"s{min(i % 40, 6)}" if i % 40 != 3 else None) for i in range(3000)]
    docs = corpus(spark, rows)
    once = mix(docs, cycled_weights(docs))
    got = once.groupBy("source").sum("taken", "size").join(once.select("source", "target").distinct(), "source").collect()
    assert len(got) == 6 and all(abs(r["sum(taken)"] - r.target) < 80 for r in got)
    assert once.where("taken > 3 * size or taken <> size * repeats").count() == 0
    again = mix(docs.repartition(7), cycled_weights(docs))
    assert sorted(map(tuple, once.select("doc_id", "taken").collect())) == sorted(map(tuple, again.select("doc_id", "taken").collect()))


def test_odd_tables(spark):
    empty = corpus(spark, [])
    assert mix(empty, cycled_weights(empty)).count() == 0
    docs = corpus(spark, [(1, None, "a"), (2, "", None), (None, "x y", None), (3, "x", "b"), (3, "x", "b")])
    weights = {r.source: r.weight for r in cycled_weights(docs).collect()}
    assert weights == {"a": 1.0, "b": 2.0, None: 3.0}
    got = mix(docs, cycled_weights(docs)).collect()
    assert len(got) == 5 and {r.slice for r in got} == {"x"}
