from __future__ import annotations

import random
import zlib

from corpus_rows import sha
from pyspark.sql import functions as F

from orderlens.llm import merkle
from orderlens.llm.merkle import manifest, tampered_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, root string"


def leaf(row) -> str:
    doc_id, text, lang, source, n_chars = row[:5]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf the siblings on its way there, None standing for the node itself."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for i, place in enumerate(at):
            run = list(runs[place // 8])
            run[place % 8] = None
            ways[i].append(run)
            at[i] = place // 8
        nodes = [sha("".join(run)) for run in runs]
    return nodes[0], ways


def fold(node: str, way) -> str:
    for run in way:
        node = sha("".join(node if x is None else x for x in run))
    return node


def plain_manifest(rows, changed):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for lang in langs]
    trees = [tree([leaf(r) for r in g]) for g in groups]
    root, upper = tree([subroot for subroot, _ in trees])
    out = []
    for group, (subroot, ways), above in zip(groups, trees, upper):
        for row, way in zip(group, ways):
            whole = way + above
            now = fold(leaf((row[0], changed(row), *row[2:])), whole)
            proof = sha("".join(x for run in whole for x in run if x is not None))
            out.append((row[0], leaf(row), subroot, root, proof, now, now == root))
    return sorted(out, key=repr)


def made(seed: int, counts: dict) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for lang, n in counts.items():
        rows += [(rng.randrange(10**6), rng.choice(["Ab c", "É d", "", None, "lower"]), lang, rng.choice(["s", None]), 3, "x")
                 for _ in range(n)]
    return rows


def test_blocks_of_a_large_tree_join_like_one_tree():
    nodes = [sha(str(i)) for i in range(merkle.BLOCK + 1)]
    roots = [merkle.levels_of(nodes[i:i + merkle.BLOCK], False)[-1][0] for i in (0, merkle.BLOCK)]
    assert merkle.levels_of(roots, True)[-1] == [tree(nodes)[0]]


def test_manifest_matches_a_plain_tree(spark):
    for counts in ({"en": 9000, None: 1, "de": 65, "fr": 8, "zz": 9}, {"en": 1}, {x: 1 for x in "abcdefghijk"}):
        rows = made(len(counts), counts)
        frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
        got = manifest(frame, F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text")))
        expected = plain_manifest(rows, lambda r: r[1].lower() if r[1] and r[0] % 2 == 0 else r[1])
        assert sorted(map(tuple, got.collect()), key=repr) == expected


def test_odd_tables(spark):
    assert manifest(spark.createDataFrame([], SCHEMA), F.col("text")).count() == 0
    rows = [(None, None, None, None, None, "x"), (1, "A" * 100_000, "en", "s", 1, "x"), (1, "A" * 100_000, "en", "s", 1, "x")]
    got = manifest(spark.createDataFrame(rows, SCHEMA), F.col("text")).collect()
    assert sorted(map(tuple, got), key=repr) == plain_manifest(rows, lambda r: r[1])
    assert all(r.verified for r in got)


def test_query_finds_the_texts_that_lost_their_capitals(spark, tmp_path):
    rows = made(7, {"en": 50, None: 20})
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(map(tuple, tampered_documents(spark, str(tmp_path)).collect()), key=repr)

    def changed(row):
        hit = row[1] and zlib.crc32(str(row[0]).encode()) % 3 == 0
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in row[1]) if hit else row[1]

    assert got == plain_manifest(rows, changed)
    assert 0 < sum(not r[-1] for r in got) < len(got)
