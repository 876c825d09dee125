"""From raw documents to token id files for training.

Each stage takes the documents that the one before it kept:

1. quality: documents that the classifier rejects go.
2. near copies: one document of each group of near duplicates stays.
3. benchmark: documents that hold passages of the benchmark go.
4. mix: sources are taken by weight; a document taken twice is there twice.
5. token ids: all texts are encoded and written as binary files; the result
   tells where each document lies in them.

``run`` writes every stage as Parquet to shared storage before the next one
reads it, so a lost executor never costs more than the current stage.

Rows that repeat a ``doc_id`` are one document: they stay or go together. Rows
without a ``doc_id`` are judged by their text. Null and empty texts are scored
like others and are no copies. Null is a source like any other. Further columns
may have any names and pass through all stages but the last. An empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.decontamination import contamination
from orderlens.llm.mixing import cycled_weights, mix
from orderlens.llm.near_copies import near_copies
from orderlens.llm.quality import THRESHOLD, score_documents
from orderlens.llm.storage import documents, read_table, stored
from orderlens.llm.token_ids import tokenized


def _identity() -> Column:
    """``doc_id``, or where there is none an id made from the text, above all others."""
    return F.coalesce("doc_id", F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(2**62))


def _identified(docs: DataFrame) -> DataFrame:
    return docs.select(_identity().alias("doc_id"), "text")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without those whose identity is in ``rejected``."""
    gone = stored(rejected.select(F.col("doc_id").alias("gone")).distinct(), "rejected")
    names = _own_names(docs)
    plain = docs.toDF(*names)
    return plain.join(gone, _identity() == F.col("gone"), "anti").toDF(*docs.columns)


def _own_names(docs: DataFrame) -> list[str]:
    """Names for the columns of ``docs`` that none added by an operator has."""
    return [c if c in ("doc_id", "text", "source") else f"other_{i}" for i, c in enumerate(docs.columns)]


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    names = _own_names(docs)
    scored = score_documents(docs.toDF(*names), read_table(spark, folder, "labels"))
    return scored.where(F.col("score") >= THRESHOLD).select(*names).toDF(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return _without(docs, near_copies(_identified(docs)).where("not kept"))


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    items = read_table(spark, folder, "benchmark")
    return _without(docs, contamination(_identified(docs), items).where("n_hit > 0"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    names = _own_names(docs)
    mixed = mix(docs.toDF(*names), cycled_weights(docs)).where("repeats > 0")
    turns = mixed.select(*names, F.explode(F.sequence(F.lit(1), "repeats")).alias("turn"))
    return turns.drop("turn").toDF(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return tokenized(docs)


STAGES = [
    ("quality", keep_good),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark),
    ("mix", mix_sources),
    ("token ids", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the ``documents`` table of a folder of Parquet tables."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
