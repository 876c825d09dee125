from __future__ import annotations

from corpus_rows import CLASHING, docs

from orderlens.llm.line_dedup import LineRuns, drop_repeated_lines, in_batches
from orderlens.llm.storage import new_folder

LONG = "  All Rights RESERVED here \t"
ROWS = [(1, f"one\n{LONG}\nend"), (2, f"{LONG.strip().lower()}\n{LONG}"), (3, f"x\n{LONG}\n{LONG}\n"), (4, None), (5, ""),
        (6, "short\nshort"), (7, "short"), (8, "short"), (9, "ÉTÉ is a line of its own"), (10, "été is a line of its own"),
        (11, "ÉTÉ IS a line of its own"), *((20 + i, f"common line number one here\nown {i}\n\n") for i in range(40))]


def brute_force(rows):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(lower)
    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def test_runs_compact_and_match_brute_force(spark):
    table = docs(spark, ROWS)
    runs = LineRuns(spark, new_folder(spark, "runs"), fanout=2)
    for batch in in_batches(table, 4):
        runs.add(batch)
    assert len(runs.live()) == 1 and runs.live()[0][:2] == (0, 3)
    got = drop_repeated_lines(table, runs).select("doc_id", "n_lines", "n_dropped", "kept_text")
    assert sorted(map(tuple, got.collect())) == brute_force(ROWS)


def test_later_batches_count_with_earlier_runs(spark):
    folder = new_folder(spark, "runs")
    for text_id in (3, 2, 1):  # a new object each time, as in later jobs
        LineRuns(spark, folder).add(docs(spark, [(text_id, "the same line in three documents")]))
    repeated = LineRuns(spark, folder).repeated().collect()
    assert [r.last_doc for r in repeated] == [3]


def test_null_ids_empty_tables_and_clashing_columns(spark):
    table = docs(spark, [(None, "the same line in three documents"), (1, "the same line in three documents"),
                         (1, "the same line in three documents\nmore")], CLASHING)
    runs = LineRuns(spark, new_folder(spark, "runs"))
    for batch in in_batches(table, 3):
        runs.add(batch)
    got = drop_repeated_lines(table, runs)
    assert sorted((str(r.doc_id), r.kept_text) for r in got.collect()) == [
        ("1", "the same line in three documents"), ("1", "the same line in three documents\nmore"), ("None", "")]
    empty = LineRuns(spark, new_folder(spark, "runs"))
    empty.add(docs(spark, []))
    assert drop_repeated_lines(docs(spark, []), empty).count() == 0
