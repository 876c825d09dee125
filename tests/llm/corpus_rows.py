"""Small made-up corpora for the tests of this folder."""

from __future__ import annotations

import hashlib
import random

DOCS = "doc_id long, text string"
#: Columns named like ones that operators add or use inside.
CLASHING = ["size", "taken", "kept", "score", "findings", "block", "hashed", "place", "gaps0", "keep_id", "n_lines", "ids"]


def docs(spark, rows, more=()):
    """Documents from (doc_id, text) pairs or texts, with more columns that hold text."""
    rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
    return spark.createDataFrame([(*r, *("x" for _ in more)) for r in rows],
                                 ", ".join([DOCS, *(f"{c} string" for c in more)])).repartition(3)


def words(seed: int, n: int, vocabulary: int = 3000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
