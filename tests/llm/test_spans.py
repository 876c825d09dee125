from __future__ import annotations

import random
import re

from corpus_rows import CLASHING, docs

from orderlens.llm.personal_data import find_personal_data
from orderlens.llm.secrets import scan
from orderlens.llm.storage import complete_folders, new_folder

PERSONAL = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
SECRET = {"assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
          "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}


def luhn(number: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def valid(kind: str, match: re.Match) -> bool:
    digits = re.sub("[^0-9]", "", match[0])
    return {"email": lambda: True, "ip": lambda: all(int(x) <= 255 for x in match[0].split(".")),
            "card": lambda: 16 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 8 <= len(digits) <= 15,
            "assign": lambda: len(match[1]) >= 8, "access": lambda: len(match[0]) >= 16,
            "hex": lambda: len(match[0]) >= 32}[kind]()


def brute_force(text, patterns):
    return [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, text or "") if valid(k, m)]


def odd_texts(pieces: list[str], n: int) -> list[str | None]:
    """Random texts of the given pieces, whose matches touch and overlap."""
    rng = random.Random(3)
    return [None, "", *("".join(rng.choice(pieces) for _ in range(rng.randrange(1, 14))) for _ in range(n))]


def found(df, kinds):
    return {r.doc_id: [(x.kind, x.start, x.end) for x in r.findings if x.kind in kinds] for r in df.collect()}


def test_personal_data_matches_plain_regular_expressions(spark):
    texts = odd_texts(["a@b.cc", "_d@e.fg", "@", ".", "é😀", " ", "1.2.3.4", "299.1.1.1", "0255", "4111 1111 1111 1111", "-", "5",
                       "+49 (30) 1234-567", "+", "0", "x", "\n", "4111111111111111"], 600)
    texts.append("é" * 1000 + " 1.1.1.1" * 2500)  # many matches in one text
    got = found(find_personal_data(docs(spark, texts)), PERSONAL)
    assert all(got[i] == brute_force(t, PERSONAL) for i, t in enumerate(texts))


def test_checksums_and_context_decide_about_added_kinds(spark):
    # Made-up numbers; the account has valid check digits.
    texts = ["DE89 3704 0044 0532 0130 00", "DE88 3704 0044 0532 0130 00", "ssn 078-05-1120", "item 078-05-1120"]
    got = {r.doc_id: [x.kind for x in r.findings] for r in find_personal_data(docs(spark, texts, CLASHING)).collect()}
    assert "account" in got[0] and "account" not in got[1] and got[2] == ["identity"] and got[3] == []


def test_secrets_match_plain_regular_expressions(spark):
    # Made-up credentials.
    texts = odd_texts(["token", "=", "secret: ", "abcdefgh1", "'", '"', "API_key", "PassWD", "AKIA", "AKIAABCDEFGH12345", " ", "é", ":",
                       "0123456789abcdef", "f", "password"], 600)
    got = found(scan(docs(spark, texts), new_folder(spark, "ledger")), SECRET)
    order = list(SECRET)
    assert all(got[i] == sorted(brute_force(t, SECRET), key=lambda x: (x[1], order.index(x[0]))) for i, t in enumerate(texts))


def test_ledger_scans_each_content_once(spark):
    ledger = new_folder(spark, "ledger")
    texts = ["password=made_up_1", "password=made_up_1", None]  # made up for the test
    assert [len(r.findings) for r in scan(docs(spark, texts), ledger).orderBy("doc_id").collect()] == [1, 1, 0]
    again = scan(docs(spark, [*texts, "plain"], CLASHING), ledger)
    assert [len(r.findings) for r in again.orderBy("doc_id").collect()] == [1, 1, 0, 0]
    rows = [spark.read.parquet(f"{ledger}/{x}").count() for x in complete_folders(spark, ledger)]
    assert rows == [2, 1]
    assert scan(docs(spark, []), ledger).count() == 0
