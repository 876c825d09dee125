from __future__ import annotations

import re

from corpus_rows import CLASHING, docs, words

from orderlens.llm.decontamination import contamination

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORDS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(rows, items):
    windows = {}
    for item_id, text in items:
        w = split(text)
        for j in range(max(len(w) - 9, bool(w))):
            windows.setdefault(tuple(w[j:j + 10]), set()).add(item_id)
    out = []
    for doc_id, text in rows:
        w, hit, found = split(text), set(), set()
        for size in {len(x) for x in windows}:
            for j in range(len(w) - size + 1):
                if ids := windows.get(tuple(w[j:j + size])):
                    hit |= {*range(j, j + size)}
                    found |= ids
        out.append((doc_id, len(w), len(hit), sorted(str(i) for i in found if i is not None)))
    return sorted(out)


def test_hits_match_brute_force(spark):
    passage, common = words(1, 30), ["the"] * 12
    items = [(1, " ".join(passage)), (2, "Short-item, HERE"), (3, None), (4, "..."), (10, " ".join(passage[5:25])), (None, "no id"),
             (11, " ".join(common)), (12, "the")]
    rows = [(i, " ".join(words(100 + i, 200))) for i in range(50)]
    rows += [(100, " ".join(words(7, 50) + passage[3:20] + words(8, 50))), (101, " ".join(passage[:9])), (102, "x short ITEM here; no ID"),
             (103, None), (104, ""), (105, " ".join(passage * 3)), (106, " ".join(["the"] * 30)), (107, "é" + " ".join(passage)),
             (108, " ".join(reversed(passage[:10])))]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = contamination(docs(spark, rows, CLASHING), table).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in got) == brute_force(rows, items)
    near = {r.doc_id: r.n_nearby for r in got}
    assert near[108] > 0 and near[0] == 0  # the words of a passage in another order


def test_odd_tables(spark):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert contamination(docs(spark, []), items).count() == 0
    assert contamination(docs(spark, ["a b"]), items.limit(0)).first().n_hit == 0
    got = contamination(docs(spark, [(None, "x a b"), (3, "a b"), (3, "a b")]), items).collect()
    assert [r.n_hit for r in got] == [2, 2, 2]
