"""Find loyalty cards that several people use: they are in two shops at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.time import MICROS_PER_DAY, MICROS_PER_SECOND, epoch_micros
from basketlens.tables import Tables


def shared_cards(tables: Tables, minutes: int = 30) -> DataFrame:
    """Cards with receipts of different stores at most ``minutes`` apart: owner,
    receipts, and how many of these clash.

    Only receipts with a card, a time and a store that has a price list count,
    which leaves out the web shop.  A card's receipts are compared day by day,
    so that a cashiers' card used all over the country is many small groups;
    receipts near midnight are also shown to the day next to them.
    """
    if minutes < 1:
        raise ValueError("minutes must be a positive integer")
    reach = minutes * 60 * MICROS_PER_SECOND
    priced = tables.stores.select("transaction_store_id").distinct()
    receipts = (
        tables.receipts.where("customer_card_id is not null and transaction_datetime is not null")
        .join(priced, "transaction_store_id", "left_semi")
        .select("customer_card_id", F.col("transaction_store_id").alias("store"), epoch_micros("transaction_datetime").alias("t"))
    )

    def day(t: F.Column) -> F.Column:
        return F.floor(t / MICROS_PER_DAY)

    shown = receipts.withColumn("day", F.explode(F.sequence(day(F.col("t") - reach), day(F.col("t") + reach))))
    near = Window.partitionBy("customer_card_id", "day").orderBy("t").rangeBetween(-reach, reach)
    clashes = F.min("store").over(near) != F.max("store").over(near)
    per_card = (
        shown.withColumn("clashes", clashes)
        .where(F.col("day") == day(F.col("t")))
        .groupBy("customer_card_id")
        .agg(F.count("*").alias("receipts"), F.count_if("clashes").alias("clashing_receipts"))
        .where("clashing_receipts > 0")
    )
    return per_card.join(tables.cards, "customer_card_id", "left").select("customer_card_id", "customer_id", "receipts", "clashing_receipts")
