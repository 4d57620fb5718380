"""Find people registered under several customer ids, and put their cards under one."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from basketlens.tables import Tables

IDENTITY = ["customer_name", "customer_surname", "customer_primary_email"]


@F.arrow_udf(StringType())
def _decomposed(text: pa.Array) -> pa.Array:
    """Unicode normal form D: a letter and its accents as characters of their own."""
    return pc.utf8_normalize(text, form="NFD")


def _same(text: Column) -> Column:
    """Equal for texts that differ only in letter case, outer white space or Unicode form."""
    return F.lower(F.regexp_replace(_decomposed(text), r"(?U)^\s+|\s+$", ""))


def merge_registrations(people: DataFrame) -> DataFrame:
    """Per ``customer_id`` the smallest id of the same person and how many
    registrations that person has.

    Rows are one person when name, surname and e-mail are equal, ignoring
    letter case, white space at both ends and Unicode form; a null surname
    equals an empty one.  Without an e-mail a row is a person of its own.
    Phones are not compared.
    """
    keys = people.select("customer_id", *(_same(F.coalesce(F.col(c), F.lit(""))).alias(c) for c in IDENTITY))
    known = F.col("customer_primary_email") != ""
    persons = keys.where(known).groupBy(*IDENTITY).agg(F.min("customer_id").alias("person_id"), F.count("*").alias("registrations"))
    found = keys.where(known).join(persons.where("registrations > 1"), IDENTITY, "left").select("customer_id", "person_id", "registrations")
    alone = keys.where(~known).select("customer_id", F.lit(None).cast("long").alias("person_id"), F.lit(None).cast("long").alias("registrations"))
    return found.unionByName(alone).select(
        "customer_id", F.coalesce("person_id", "customer_id").alias("person_id"), F.coalesce("registrations", F.lit(1)).cast("long").alias("registrations")
    )


def merged_cards(tables: Tables, persons: DataFrame) -> DataFrame:
    """All cards, owned by persons.  Unknown owners stay as they are."""
    moved = persons.where("person_id <> customer_id").select("customer_id", "person_id")
    return tables.cards.join(moved, "customer_id", "left").select("customer_card_id", F.coalesce("person_id", "customer_id").alias("customer_id"))
