"""Personal data in texts: e-mail and IP addresses, card and phone numbers, bank accounts, identity numbers.

Regular expressions propose spans, checksums (Luhn for cards, mod-97 for bank
accounts) confirm them, and nearby words adjust the score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.spans import Rule, count_kind, find_spans, listed
from orderlens.llm.storage import documents

BYTE = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
# A match starts where its first run of characters does, or where the last match ended.
RUN_START = r"(?:(?<![{0}])|\G)"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def is_card(value: Column) -> Column:
    """16 to 19 digits that pass the Luhn check."""
    return F.length(_digits(value)).between(16, 19) & F.call_function("luhn_check", _digits(value))


def is_account(value: Column) -> Column:
    """The number with its first four characters moved to the end, A as 10 to Z as 35, leaves 1 when divided by 97."""
    bare = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(bare, F.lit(5), F.length(bare)), F.left(bare, F.lit(4)))
    codes = F.transform(F.sequence(F.lit(1), F.length(turned)), lambda i: F.ascii(F.substring(turned, i, F.lit(1))))
    return F.aggregate(codes, F.lit(0), lambda left, c: F.when(c < 58, (left * 10 + c - 48) % 97)
                       .otherwise((left * 100 + c - 55) % 97).cast("int")) == 1


BASE = [
    Rule("email", RUN_START.format("A-Za-z0-9._%+-") + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         score=0.9, near="mail|e-mail|email|contact|write", needs="@"),
    Rule("ip", RUN_START.format("0-9") + r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda v: v.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"), score=0.6, near="ip|host|server|address|login",
         against="version|release|section", needs="."),
    Rule("card", "[0-9](?:[ -]?[0-9])++", is_card, score=0.7, near="card|visa|mastercard|credit|debit|payment",
         against="order|tracking|isbn|serial"),
    Rule("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: F.length(_digits(v)).between(8, 15), score=0.6,
         near="phone|tel|call|mobile|fax|contact", needs="+"),
]
ADDED = [
    Rule("account", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         is_account, score=0.7, near="iban|account|bank|konto|transfer", against="serial|part|model", least=0.5),
    Rule("identity", "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", score=0.3,
         near="ssn|social security|identity|id number", least=0.5, needs="-"),
]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``findings``: kind, start, end, value and score of each span, by kind, then start."""
    return find_spans(docs, [*BASE, *ADDED])


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data of each kind every document holds, and where."""
    found = find_personal_data(documents(spark, folder).select("doc_id", "text"))
    kinds = [rule.kind for rule in BASE]
    base = F.filter("findings", lambda x: x["kind"].isin(kinds))
    return found.select("doc_id", *(count_kind(F.col("findings"), k).alias(f"n_{k}") for k in kinds),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"))
