"""What is bought together: pairs of items that share a basket.

A basket is any group of items: a receipt's SKUs, or all SKUs a customer has
bought.  Baskets become sorted arrays, and their pairs are counted map-side
before anything is shuffled.  A basket too large for that is cut into blocks,
and each pair of blocks is a row of its own, so that even a receipt number
used for a third of all lines is spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.tables import Tables

#: Items of one block: up to half a million pairs come from one row.
BLOCK_ITEMS = 1000


def _later(items: str, at: str) -> F.Column:
    """The items after position ``at`` (from 0)."""
    return F.slice(items, F.col(at) + 2, F.size(items))


def pair_counts(held: DataFrame, basket: str, item: str, *, block: int = BLOCK_ITEMS) -> DataFrame:
    """In how many baskets two items lie together: ``first``, ``second`` (first < second), ``together``.

    ``held`` has a row for each item of each basket; repeated rows count once,
    null baskets and items are left out.
    """
    known = held.where(F.col(basket).isNotNull() & F.col(item).isNotNull())
    baskets = known.groupBy(F.col(basket).alias("basket")).agg(F.array_sort(F.collect_set(item)).alias("items"))
    single = baskets.where(F.size("items") <= block)
    within = single.select("items", F.posexplode("items").alias("at", "first")).select(
        "first", F.explode(_later("items", "at")).alias("second")
    )

    parts = F.sequence(F.lit(0), F.floor((F.size("items") - 1) / block).cast("int"))
    blocks = baskets.where(F.size("items") > block).select("basket", "items", F.explode(parts).alias("part")).select(
        "basket", "part", F.slice("items", F.col("part") * block + 1, F.lit(block)).alias("items")
    )
    others = blocks.select("basket", F.col("part").alias("other"), F.col("items").alias("seconds"))
    # The items ascend, so a later block holds only larger ones.
    crossed = blocks.join(others, "basket").where("part <= other").repartition("basket", "part", "other")
    across = crossed.select("seconds", F.explode("items").alias("first")).select("first", F.explode("seconds").alias("second")).where("first < second")
    return within.unionByName(across).groupBy("first", "second").agg(F.count("*").alias("together"))


def sku_pairs(tables: Tables, *, block: int = BLOCK_ITEMS) -> DataFrame:
    """SKUs bought on the same receipt and how much more often than by chance.

    One row per pair that shares a receipt: their common receipts, these as a
    share of each SKU's receipts, and the lift, which is 1 where two SKUs meet
    as often as they would by chance.
    """
    held = tables.checks.select("transaction_id", "sku_id").where("transaction_id is not null and sku_id is not null").distinct()
    total = held.agg(F.count_distinct("transaction_id")).first()[0]
    each = held.groupBy("sku_id").agg(F.count("*").alias("n"))
    pairs = pair_counts(held, "transaction_id", "sku_id", block=block)
    with_counts = pairs.join(each.toDF("first", "n1"), "first").join(each.toDF("second", "n2"), "second")
    n1, n2, together = (F.col(c).cast("double") for c in ("n1", "n2", "together"))
    return with_counts.select(
        F.col("first").alias("first_sku_id"),
        F.col("second").alias("second_sku_id"),
        F.col("together").alias("receipts"),
        (together / n1).alias("first_share"),
        (together / n2).alias("second_share"),
        (together * F.lit(float(total)) / (n1 * n2)).alias("lift"),
    )
