"""Secrets in texts, found once for each distinct content.

A ledger in shared storage is addressed by content: one row for every SHA-256
of a text and version of the rules that has been scanned, with what was
found. A scan looks only at contents that the ledger lacks for the current
rules, adds them, and joins the findings back to every document with that
content. Changing ``RULES`` means raising ``RULES_VERSION``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.spans import FINDINGS, Rule, count_kind, find_spans, listed
from orderlens.llm.storage import complete_folders, documents, new_folder

RULES_VERSION = 1
ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
BASE = [
    Rule("assign", ASSIGN, lambda v: F.length(F.regexp_extract(v, ASSIGN, 1)) >= 8, score=0.7,
         near="login|credentials|config|env", against="example|placeholder|dummy"),
    Rule("access", "AKIA[A-Z0-9]++", lambda v: F.length(v) >= 16, score=0.9, near="aws|access|key", needs="AKIA"),
    Rule("hex", "[0-9a-f]{32,}+", score=0.5, near="key|secret|token|hash", against="commit|checksum|md5|sha"),
]
ADDED = [
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", needs="PRIVATE KEY"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]++", score=0.9, needs="eyJ"),
]
LEDGER = f"blob string, findings {FINDINGS}"


def _scanned(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger's rows for the current rules; each scan has added a folder."""
    own = [f"{ledger}/{x}" for x in complete_folders(spark, ledger) if x.startswith(f"rules-{RULES_VERSION}-")]
    return spark.read.schema(LEDGER).parquet(*own) if own else spark.createDataFrame([], LEDGER)


def scan(docs: DataFrame, ledger: str) -> DataFrame:
    """``docs`` with ``findings``, by start, and ``blob``, the text's SHA-256.

    ``ledger`` is a folder in shared storage that may be new, and that one
    job may write to at a time. A null text counts as empty. Both new columns
    replace columns of the same names.
    """
    spark = docs.sparkSession
    docs = docs.drop("findings", "blob").withColumn("blob", F.sha2(F.coalesce("text", F.lit("")), 256))
    unseen = docs.select("blob", "text").dropDuplicates(["blob"]).join(_scanned(spark, ledger), "blob", "anti")
    order = {rule.kind: i for i, rule in enumerate([*BASE, *ADDED])}
    rank = F.create_map(*(F.lit(x) for pair in order.items() for x in pair))
    found = find_spans(unseen, [*BASE, *ADDED])
    by_start = F.transform(F.array_sort(F.transform("findings", lambda x: F.struct(
        x["start"].alias("start"), rank[x["kind"]].alias("rank"), x.alias("finding")))), lambda x: x["finding"])
    number = len(complete_folders(spark, ledger))
    found.select("blob", by_start.alias("findings")).write.mode("overwrite").parquet(
        f"{ledger}/rules-{RULES_VERSION}-{number:06d}")
    return docs.join(_scanned(spark, ledger), "blob").select(*docs.columns, "findings")


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    found = scan(documents(spark, folder).select("doc_id", "text"), new_folder(spark, "secret-ledger"))
    kinds = [rule.kind for rule in BASE]
    base = F.filter("findings", lambda x: x["kind"].isin(kinds))
    return found.select("doc_id", *(count_kind(F.col("findings"), k).alias(f"n_{k}") for k in kinds),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"))
