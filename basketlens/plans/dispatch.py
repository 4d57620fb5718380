"""Make a campaign ready to send, with a control group held back to measure its effect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.ranking import cumulative_count
from basketlens.operators.offers import exact_number
from basketlens.sources.delimited import export_table

CHANNELS = {"email": "customer_primary_email", "phone": "customer_primary_phone"}


def _filled(text: Column) -> Column:
    """Without white space at both ends; null if nothing is left."""
    bare = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    return F.when(bare != "", bare)


def campaign_dispatch(offers: DataFrame, customers: DataFrame, people: DataFrame, control_share: float) -> DataFrame:
    """One row per customer with an offer: segment, number of offers, address and whether they are held back.

    E-mail comes before phone.  Of the customers with an address in each
    segment exactly ``control_share``, rounded down, are held back.  They are
    drawn by a hash of their id, so the same data gives the same draw, and
    ranked without gathering a segment in one task.
    """
    if not 0 <= control_share <= 1:
        raise ValueError("control_share must lie between 0 and 1")
    each = offers.groupBy("customer_id").agg(F.count("*").alias("offers"))
    email, phone = (_filled(F.col(c)) for c in CHANNELS.values())
    contacts = people.select("customer_id", email.alias("email"), phone.alias("phone"))
    found = each.join(customers.select("customer_id", "customer_segment"), "customer_id", "left").join(contacts, "customer_id", "left")
    found = found.select(
        "customer_id", "customer_segment", "offers",
        F.when(F.col("email").isNotNull(), "email").when(F.col("phone").isNotNull(), "phone").otherwise("none").alias("channel"),
        F.coalesce("email", "phone").alias("address"),
    )
    # Spark's hash of a long never gives two ids the same value, so there are no ties.
    drawn = found.where("address is not null").select("customer_id", F.coalesce("customer_segment", F.lit(0)).alias("segment"), F.xxhash64("customer_id").alias("lot"))
    drawn = cumulative_count(drawn, "lot", by=("segment",)).where(F.col("cum") <= F.floor(exact_number(control_share) * F.col("population")))
    return found.join(drawn.select("customer_id", F.lit(True).alias("held_back")), "customer_id", "left").withColumn("held_back", F.coalesce("held_back", F.lit(False)))


def write_mailings(dispatch: DataFrame, offers: DataFrame, folder: str) -> None:
    """One text file set per channel with each address and its offers, and the list of customers held back."""
    sent = dispatch.where("not held_back").select("customer_id", "channel", "address")
    rows = sent.join(offers.drop("customer_segment", "customer_primary_store"), "customer_id").drop("customer_id")
    for channel in CHANNELS:
        export_table(rows.where(F.col("channel") == channel).drop("channel"), f"{folder}/{channel}.tsv")
    export_table(dispatch.where("held_back").select("customer_id", "customer_segment"), f"{folder}/held_back.tsv")
