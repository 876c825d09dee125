from __future__ import annotations

from corpus_rows import CLASHING, docs, sha

from orderlens.llm.exact_copies import filter_blocks, mark_copies

ODD = [(1, "a"), (2, "a"), (3, None), (4, ""), (5, "b" * 300_000), (6, "b" * 300_000), (7, "A"), (8, "é"), (8, "é"),
       (None, "a"), (None, "alone"), *((100 + i, "hot") for i in range(300)), *((1000 + i, f"only {i}") for i in range(300))]


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    best = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    return sorted(((i, best[t or ""], len(groups[t or ""]), i == best[t or ""], sha(t or "")) for i, t in rows), key=str)


def test_copies_match_grouping_by_text(spark):
    for bits in (16, 1):  # a full filter lets more rows into the shuffle and changes nothing
        got = mark_copies(docs(spark, ODD), bits_per_row=bits, max_filter_mb=1)
        assert sorted(map(tuple, got.select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()), key=str) == expected(ODD)


def test_empty_table_and_clashing_columns(spark):
    assert mark_copies(docs(spark, [])).count() == 0
    got = mark_copies(docs(spark, ["a", "a", "b"], CLASHING))
    assert {"hashed", "block", "score"} <= set(got.columns) and got.where("kept").count() == 2
    assert {r.hashed for r in got.collect()} == {"x"}


def test_filter_size_is_bounded():
    assert filter_blocks(0) == 1 and filter_blocks(10**12, max_filter_mb=8) * 4096 == 8 * 2**20
