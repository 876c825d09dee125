"""Exact duplicates, found with a Bloom filter so that unique rows never shuffle.

The first pass hashes every text to two bits of a blocked Bloom filter and
keeps the bits that at least two rows hit. The second pass looks every row up
in that filter. A row with a bit that no other row hits has no copy and passes
straight through; only the rest are grouped by the SHA-256 of their text. A
false positive of the filter costs the shuffle of one row and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.storage import documents, free_name, stored

BLOCK_BITS = 32768  # bits of one bitmap made by bitmap_construct_agg
RESULT = ["keep_id", "group_size", "kept", "text_sha256"]


def filter_blocks(rows: int, bits_per_row: int = 16, max_filter_mb: int = 128) -> int:
    """Blocks of 4 KB, a power of two, for a filter of so many bits a row."""
    blocks = 1
    while blocks * BLOCK_BITS < rows * bits_per_row and blocks * 2 * BLOCK_BITS <= max_filter_mb * 2**23:
        blocks *= 2
    return blocks


def _bits(hashed: Column) -> tuple[Column, Column]:
    """Two positions within a block, from bits that the block number does not use."""
    return (F.shiftrightunsigned(hashed, 49).cast("int"),
            F.shiftrightunsigned(hashed, 34).bitwiseAND(F.lit(BLOCK_BITS - 1)).cast("int"))


def repeat_filter(hashes: DataFrame, blocks: int) -> DataFrame:
    """``block`` and ``bitmap``: the bits hit by two or more rows of column ``hashed``."""
    hits = hashes.select(F.pmod("hashed", F.lit(blocks)).alias("block"),
                         F.explode(F.array_distinct(F.array(*_bits(F.col("hashed"))))).alias("bit"))
    return (hits.groupBy("block", "bit").count().where("count > 1")
            .groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bitmap")))


def _is_set(bitmap: Column, bit: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return F.getbit(byte, F.pmod(bit, F.lit(8))) == 1


def mark_copies(docs: DataFrame, bits_per_row: int = 16, max_filter_mb: int = 128) -> DataFrame:
    """``docs`` with the group of equal texts that each row belongs to.

    Adds ``keep_id`` (the largest ``doc_id`` of the group), ``group_size``,
    ``kept`` and ``text_sha256``; these replace columns of the same names. A
    null text equals an empty one. Rows that repeat the largest ``doc_id``
    all count as kept, and a null ``doc_id`` stays only in a group without
    any other. An empty table gives an empty result.

    The filter is broadcast and takes at most ``max_filter_mb``. Beyond
    ``max_filter_mb * 2**23 / bits_per_row`` rows it lets more unique rows into
    the shuffle.
    """
    blocks = filter_blocks(docs.count(), bits_per_row, max_filter_mb)
    docs = docs.drop(*RESULT)
    hashed, block, bitmap = (free_name(docs, x) for x in ("hashed", "block", "bitmap"))
    text = F.coalesce("text", F.lit(""))
    repeats = repeat_filter(docs.select(F.xxhash64(text).alias("hashed")), blocks)
    rows = docs.withColumn(hashed, F.xxhash64(text)).withColumn(block, F.pmod(hashed, F.lit(blocks)))
    rows = rows.join(F.broadcast(repeats.select(F.col("block").alias(block), F.col("bitmap").alias(bitmap))),
                     block, "left")
    first, second = _bits(F.col(hashed))
    repeated = F.coalesce(_is_set(F.col(bitmap), first) & _is_set(F.col(bitmap), second), F.lit(False))
    sha = F.sha2(text, 256)

    unique = rows.where(~repeated).select(
        *docs.columns, F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), sha.alias("text_sha256"))
    maybe = rows.where(repeated).select(*docs.columns, sha.alias("text_sha256"))
    # Written first, so that the join is one of two plain inputs: a small one is
    # broadcast, and otherwise Spark splits the rows of a text with very many copies.
    groups = stored(maybe.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"),
                                                     F.count(F.lit(1)).alias("group_size")), "copy-groups")
    return unique.unionByName(
        maybe.join(groups, "text_sha256")
        .select(*docs.columns, "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                "text_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the document that stays for its text and how many share it."""
    return mark_copies(documents(spark, folder)).select("doc_id", *RESULT)
