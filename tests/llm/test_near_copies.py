from __future__ import annotations

import random

import numpy as np
from corpus_rows import CLASHING, docs, words

from orderlens.llm.components import components
from orderlens.llm.near_copies import EMPTY, _rare_shingles, near_copies, sketches
from orderlens.llm.words import BLANKS, PIECE, shingle_sets, word_hashes


def changed(base: list[str], seed: int, times: int) -> str:
    rng, out = random.Random(seed), list(base)
    for _ in range(times):
        out[rng.randrange(len(out))] = f"new{rng.randrange(10**6)}"
    return " ".join(out)


def brute_force(rows, size):
    sets = []
    for _, text in rows:
        w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split(" ") if text else []
        w = [x for x in w if x]
        sets.append({tuple(w[i:i + size]) for i in range(max(len(w) - size, 0) + 1)} if w else set())
    label = list(range(len(rows)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                x, y = root(i), root(j)
                label[max(x, y)] = min(x, y)
    groups = {}
    for i, (doc_id, _) in enumerate(rows):
        groups.setdefault(root(i), []).append(doc_id)
    return sorted((d, len(s), min(groups[root(i)]), d == min(groups[root(i)])) for i, ((d, _), s) in enumerate(zip(rows, sets)))


def test_groups_match_comparing_all_pairs(spark):
    rows, base = [], words(1, 150)
    rows += [(1000 - i, changed(base, i, i % 9)) for i in range(150)]  # one large group with stragglers
    for g in range(20):
        own = words(50 + g, 60)
        rows += [(2000 + 10 * g + i, changed(own, i, i)) for i in range(5)]
    rows += [(1, None), (2, ""), (3, "  "), (4, "one Two"), (5, "ONE two"), (6, "one"), (7, " ".join(base)), (8, " ".join(base).upper())]
    got = near_copies(docs(spark, rows), shingle_words=4)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 4)


def test_odd_tables(spark):
    assert near_copies(docs(spark, [])).count() == 0
    assert near_copies(docs(spark, [None, ""])).where("kept").count() == 2
    got = near_copies(docs(spark, [(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (None, None)], CLASHING))
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in got.collect()) == [
        ("3", "3", True), ("3", "3", True), ("None", "3", False), ("None", "None", True)]


def test_sketches_fill_every_bin_and_estimate_similarity():
    rng = np.random.default_rng(2)
    shared, a, b = (rng.integers(1, 2**63, n, dtype=np.uint64) for n in (800, 100, 100))
    pair = sketches([np.concatenate([shared, a]), np.concatenate([shared, b])], 512)
    assert abs((pair[0] == pair[1]).mean() - 0.8) < 0.08
    small = sketches([shared[:1], shared[:2], shared[:0]], 96)
    assert (small[:2] != EMPTY).all() and (small[2] == EMPTY).all()


def test_words_hash_alike_in_any_place_and_piece():
    long = b"ab " * PIECE
    found, counts = word_hashes([b"  AB cd", None, long, b"x" * (PIECE + 9000), b"cd"], BLANKS)
    assert counts.tolist() == [2, 0, PIECE, 1, 1]
    assert len(set(found[[0, 2, PIECE]].tolist())) == 1 and found[1] == found[-1] and found[0] != found[1]
    assert [len(x) for x in shingle_sets([b"a b c d e", b"a b a b a b", b"a", b""], 4)] == [2, 2, 1, 0]


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, 100 + i) for i in range(1, 60)]
    links = spark.createDataFrame([*chain, *star, (200, 200), (301, 300), (300, 301)], "a long, b long")
    got = {r.node: r.label for r in components(links).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100), 300: 300, 301: 300}


def test_a_shared_passage_brings_no_unrelated_documents_together(spark):
    passage = words(9, 40)
    sets = shingle_sets([" ".join(words(100 + i, 40) + passage).encode() for i in range(300)], 4)
    rows = [(i, len(x), x.view(np.int64).tolist()) for i, x in enumerate(sets)]
    frame = spark.createDataFrame(rows, "node long, size int, shingles array<long>")
    assert _rare_shingles(frame, 80).count() == 0
    twin = sets[0].copy()
    twin[:5] = 1
    rows.append((300, len(twin), twin.view(np.int64).tolist()))
    frame = spark.createDataFrame(rows, "node long, size int, shingles array<long>")
    assert {r.node for r in _rare_shingles(frame, 80).collect()} == {0, 300}


def test_texts_of_a_passage_and_too_much_of_their_own_are_not_compared(spark):
    passage = words(9, 100)
    sets = shingle_sets([" ".join([f"own{i}x{k}" for k in range(20)] + passage).encode() for i in range(300)], 4)
    rows = [(i, len(x), x.view(np.int64).tolist()) for i, x in enumerate(sets)]
    assert _rare_shingles(spark.createDataFrame(rows, "node long, size int, shingles array<long>"), 80).count() == 0
