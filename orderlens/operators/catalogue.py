"""A supplier's price list, conformed to the product catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import char_len, trim_to_null
from orderlens.operators.keys import assign_dense_ids
from orderlens.schemas import PRICE, PRODUCTS

PRICE_LIMIT = 10 ** (PRICE.precision - PRICE.scale)


def conform_catalogue(parts: DataFrame) -> DataFrame:
    """Price list rows with the catalogue's columns and ``problems``, the sorted names of all that is wrong.

    Prices are rounded from their shortest decimal notation, half away from
    zero, to cents. One that its declared type can't hold is null and counts as
    overflowing.
    """
    stated = F.when(~F.isnan("p_retailprice"), F.col("p_retailprice"))
    price = F.round(F.col("stated").cast("string").try_cast("decimal(38,20)"), 2)
    rows = parts.withColumn("stated", stated).select(
        "p_partkey", trim_to_null("p_name").alias("product_name"), trim_to_null("p_type").alias("category"), "stated", price.alias("price"))
    overflows = F.col("stated").isNotNull() & F.coalesce(F.abs("price") >= PRICE_LIMIT, F.lit(True))
    rules = {
        "missing_name": F.col("product_name").isNull(),
        "missing_category": F.col("category").isNull(),
        "missing_price": F.col("stated").isNull(),
        "long_name": char_len("product_name") > PRODUCTS.max_lengths["product_name"],
        "long_category": char_len("category") > PRODUCTS.max_lengths["category"],
        "price_not_positive": F.coalesce(F.col("price") <= 0, F.col("stated") < 0),
        "price_overflow": overflows,
    }
    problems = F.array_compact(F.array(*(F.when(rule, F.lit(name)) for name, rule in sorted(rules.items()))))
    return rows.select("p_partkey", "product_name", "category", F.when(~overflows, F.col("price")).cast(PRICE).alias("unit_price"),
                       problems.alias("problems"))


def number_products(conformed: DataFrame, first_key: int) -> DataFrame:
    """Rows without problems get the keys from ``first_key`` on, in the order of ``p_partkey``."""
    keys = assign_dense_ids(conformed.where(F.size("problems") == 0).select("p_partkey"), ["p_partkey"], "product_id", start=first_key)
    return conformed.join(keys, "p_partkey", "left").select(
        "p_partkey", "product_id", "product_name", "category", "unit_price", "problems")


def as_products(loaded: DataFrame) -> DataFrame:
    return loaded.where("product_id is not null").select(*PRODUCTS.columns)


def as_rejected_products(loaded: DataFrame) -> DataFrame:
    return loaded.where("product_id is null").drop("product_id")
