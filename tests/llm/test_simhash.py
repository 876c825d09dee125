from __future__ import annotations

import random

import xxhash
from corpus_rows import CLASHING, docs, words
from pyspark.sql import functions as F

from orderlens.llm.simhash import fingerprint, similar_fingerprints, variants


def plain_fingerprint(text: str | None) -> int:
    found = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\f\r":
        found = found.replace(blank, " ")
    found = [w for w in found.split(" ") if w]
    runs = [" ".join(found[i:i + 3]) for i in range(max(len(found) - 2, 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_force(rows):
    """All pairs compared, in ascending doc_id order."""
    prints = {doc_id: plain_fingerprint(text) for doc_id, text in rows}
    label = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if label[b] < label[a] and (prints[a] ^ prints[b]).bit_count() <= 3:
                    label[a], changed = label[b], True
    return sorted((d, f"{prints[d]:016x}", label[d]) for d in prints)


def test_groups_match_comparing_all_pairs(spark):
    rng, rows = random.Random(3), []
    for group in range(8):
        base = words(group, 200)
        for i in range(25):
            text = list(base)
            for _ in range(i % 6):
                text[rng.randrange(len(text))] = f"new{rng.randrange(999)}"
            rows.append((rng.randrange(10**6), " ".join(text)))
    rows += [(-1, None), (-2, ""), (-3, " \n\t"), (-4, "one Two"), (-5, "ONE two"), (-6, "é x y Z w"), (-7, "w " * 70_000)]
    got = similar_fingerprints(docs(spark, rows, CLASHING))
    assert sorted(map(tuple, got.collect())) == brute_force(rows)


def test_odd_tables(spark):
    assert similar_fingerprints(docs(spark, [])).count() == 0
    got = similar_fingerprints(docs(spark, [(None, "a b c"), (4, "a b c"), (4, "a b c"), (None, None)]))
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got.collect()) == [
        ("4", "4"), ("4", "4"), ("None", "4"), ("None", "None")]


def test_numbers_within_the_radius_share_a_variant_for_every_choice_of_bits(spark):
    rng = random.Random(4)
    start = [rng.getrandbits(63) for _ in range(300)]
    for radius in (1, 2, 3):
        rows = [(a, a ^ sum(1 << i for i in rng.sample(range(63), rng.randint(0, radius)))) for a in start]
        frame = spark.createDataFrame(rows, "a long, b long")
        assert frame.where(~F.arrays_overlap(variants(F.col("a"), radius), variants(F.col("b"), radius))).count() == 0


def test_long_texts_are_hashed_in_portions():
    text = " ".join(words(5, 80_000))
    assert fingerprint(text.encode()) == plain_fingerprint(text)
