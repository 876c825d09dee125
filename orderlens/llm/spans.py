"""Finding spans of text by rules, with DataFrame functions only.

A rule's pattern proposes spans, its check confirms them, and words near a
span raise or lower the score. Positions count code points from 0; ends are
exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import free_name

CHUNK = 1000
FINDINGS = "array<struct<kind:string,start:bigint,end:bigint,value:string,score:double>>"


@dataclass(frozen=True)
class Rule:
    """``check`` gets the matched text. Spans scoring under ``least`` are left out."""

    kind: str
    pattern: str
    check: Callable[[Column], Column] | None = None
    score: float = 1.0
    near: str = ""  # words, separated by |, that raise the score by 0.3
    against: str = ""  # words that lower it by 0.3
    least: float = 0.0
    needs: str = ""  # texts without this string are not searched


def running_totals(numbers: Column) -> Column:
    """For each of an array's numbers, the sum of those before it.

    The array is worked on in chunks, as appending to one long array for each
    number would take time that grows with the square of its length.
    """
    def before(xs: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("sum"), F.array().cast("array<bigint>").alias("list"))
        return F.aggregate(xs, start, lambda a, x: F.struct(
            (a["sum"] + x).alias("sum"), F.concat(a["list"], F.array(a["sum"])).alias("list")), lambda a: a["list"])

    def total(xs: Column) -> Column:
        return F.aggregate(xs, F.lit(0).cast("long"), lambda a, x: a + x)

    chunks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(CHUNK)),
                         lambda i: F.slice(numbers, i, CHUNK))
    return F.flatten(F.zip_with(chunks, before(F.transform(chunks, total)),
                                lambda c, first: F.transform(before(c), lambda x: x + first)))


def _mentions(text: Column, words: str) -> Column:
    return text.rlike(rf"(?i)(?<![a-z])(?:{words})(?![a-z])") if words else F.lit(False)


def find_spans(docs: DataFrame, rules: list[Rule], window: int = 40) -> DataFrame:
    """``docs`` with ``findings``: the spans in ``text`` by rule, then start.

    Each rule takes leftmost matches that don't overlap; a match that fails
    its check is dropped and its text not searched again by that rule. The
    score looks at ``window`` characters on both sides, as far as the next
    match of the same rule. A null text counts as empty. ``findings``
    replaces a column of that name.
    """
    docs = docs.drop("findings")
    text, hits, gaps, starts = (free_name(docs, x) for x in ("searched", "hits", "gaps", "starts"))
    rows = docs.withColumn(text, F.coalesce("text", F.lit("")))
    none = F.array().cast("array<string>")
    for i, rule in enumerate(rules):
        found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
        rows = rows.withColumn(f"{hits}{i}", F.when(F.contains(text, F.lit(rule.needs)), found).otherwise(none)
                               if rule.needs else found)
    for i, rule in enumerate(rules):  # what lies between the matches gives their positions
        rows = rows.withColumn(f"{gaps}{i}", F.when(F.size(f"{hits}{i}") > 0, F.split(text, rule.pattern, -1)).otherwise(none))
    lists = []
    for i, rule in enumerate(rules):
        hit, gap, start = F.col(f"{hits}{i}"), F.col(f"{gaps}{i}"), f"{starts}{i}"
        count = F.size(hit)
        lengths = F.zip_with(F.slice(gap, 1, count), hit, lambda g, h: (F.length(g) + F.length(h)).cast("long"))
        rows = rows.withColumn(start, F.when(count > 0, running_totals(lengths)))
        spans = F.transform(F.arrays_zip(hit.alias("value"), gap.alias("gap"), F.slice(gap, 2, F.greatest(count, F.lit(1))).alias("next"),
                                         F.col(start).alias("from")),
                            lambda x: _finding(rule, x, window))
        spans = F.filter(F.slice(spans, 1, count), lambda x: x["score"] >= rule.least)
        lists.append(F.when(count > 0, F.filter(spans, lambda x: rule.check(x["value"])) if rule.check else spans)
                     .otherwise(F.array().cast(FINDINGS)))
    return rows.select(*docs.columns, F.concat(*lists).cast(FINDINGS).alias("findings"))


def _finding(rule: Rule, x: Column, window: int) -> Column:
    near = F.concat(F.right(x["gap"], F.lit(window)), F.lit(" \n "), F.left(x["next"], F.lit(window)))
    start = x["from"] + F.length(x["gap"])
    score = (F.lit(rule.score) + F.when(_mentions(near, rule.near), 0.3).otherwise(0.0)
             - F.when(_mentions(near, rule.against), 0.3).otherwise(0.0))
    return F.struct(F.lit(rule.kind).alias("kind"), start.cast("long").alias("start"),
                    (start + F.length(x["value"])).cast("long").alias("end"), x["value"].alias("value"),
                    F.round(F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)), 2).alias("score"))


def count_kind(findings: Column, kind: str) -> Column:
    return F.size(F.filter(findings, lambda x: x["kind"] == kind)).cast("long")


def listed(findings: Column) -> Column:
    """The spans as ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
