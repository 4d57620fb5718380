"""Base tables of the loyalty model, their schemas and a lazy loader."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
QUANTITY = T.DecimalType(20, 10)

SCHEMAS: dict[str, T.StructType] = {
    "personal_information": T.StructType([
        T.StructField("customer_id", T.LongType(), False),
        T.StructField("customer_name", T.StringType(), False),
        T.StructField("customer_surname", T.StringType()),
        T.StructField("customer_primary_email", T.StringType()),
        T.StructField("customer_primary_phone", T.StringType()),
    ]),
    "cards": T.StructType([
        T.StructField("customer_card_id", T.LongType(), False),
        T.StructField("customer_id", T.LongType()),
    ]),
    "sku_group": T.StructType([
        T.StructField("group_id", T.LongType(), False),
        T.StructField("group_name", T.StringType()),
    ]),
    "product_grid": T.StructType([
        T.StructField("sku_id", T.LongType(), False),
        T.StructField("sku_name", T.StringType()),
        T.StructField("group_id", T.LongType()),
    ]),
    "stores": T.StructType([
        T.StructField("transaction_store_id", T.LongType(), False),
        T.StructField("sku_id", T.LongType()),
        T.StructField("sku_purchase_price", MONEY),
        T.StructField("sku_retail_price", MONEY),
    ]),
    "receipts": T.StructType([
        T.StructField("transaction_id", T.LongType(), False),
        T.StructField("customer_card_id", T.LongType()),
        T.StructField("transaction_summ", MONEY),
        T.StructField("transaction_datetime", T.TimestampNTZType()),
        T.StructField("transaction_store_id", T.LongType()),
    ]),
    "checks": T.StructType([
        T.StructField("transaction_id", T.LongType()),
        T.StructField("sku_id", T.LongType()),
        T.StructField("sku_amount", QUANTITY),
        T.StructField("sku_summ", MONEY),
        T.StructField("sku_summ_paid", MONEY),
        T.StructField("sku_discount", MONEY),
    ]),
    "analysis_date": T.StructType([
        T.StructField("analysis_formation", T.TimestampNTZType()),
    ]),
}

# Tables in the order a bulk load should append them: parents before children.
BASE_TABLES: tuple[str, ...] = (
    "personal_information",
    "sku_group",
    "cards",
    "product_grid",
    "stores",
    "receipts",
    "checks",
    "analysis_date",
)

FEED_SCHEMAS: dict[str, T.StructType] = {
    "receipt_feed": T.StructType(
        [
            T.StructField("feed_file", T.StringType(), False),
            T.StructField("feed_line", T.LongType(), False),
            T.StructField("loaded_at", T.TimestampNTZType(), False),
        ]
        + [
            T.StructField(c, T.StringType())
            for c in ("transaction_id", "customer_card_id", "transaction_summ",
                      "transaction_datetime", "transaction_store_id")
        ]
    ),
    "check_feed": T.StructType(
        [
            T.StructField("feed_file", T.StringType(), False),
            T.StructField("feed_line", T.LongType(), False),
            T.StructField("loaded_at", T.TimestampNTZType(), False),
        ]
        + [
            T.StructField(c, T.StringType())
            for c in ("transaction_id", "sku_id", "sku_amount", "sku_summ",
                      "sku_summ_paid", "sku_discount")
        ]
    ),
}


def conform_types(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of a table, cast to their declared types."""
    schema = SCHEMAS.get(name) or FEED_SCHEMAS[name]
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass
class Tables:
    """The base tables, read on first use from ``folder/<name>.parquet``.

    Any table may be supplied directly as a DataFrame through ``overrides``,
    which is how jobs run over freshly loaded or in-memory data.
    """

    spark: SparkSession
    folder: str | None = None
    overrides: dict[str, DataFrame] = field(default_factory=dict)
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)
    # Small values derived from the tables once per job, such as the analysis instant.
    scalars: dict[str, object] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if name not in self._cache:
            if self.folder is None:
                raise ValueError(f"table {name!r} was not supplied and no folder is set")
            df = self.spark.read.parquet(os.path.join(self.folder, f"{name}.parquet"))
            if name in SCHEMAS or name in FEED_SCHEMAS:
                df = conform_types(df, name)
            self._cache[name] = df
        return self._cache[name]

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A copy in which the named tables are replaced by the given frames."""
        merged = dict(self.overrides)
        merged.update(frames)
        return Tables(self.spark, self.folder, merged)

    personal_information = property(lambda self: self.table("personal_information"))
    cards = property(lambda self: self.table("cards"))
    sku_group = property(lambda self: self.table("sku_group"))
    product_grid = property(lambda self: self.table("product_grid"))
    stores = property(lambda self: self.table("stores"))
    receipts = property(lambda self: self.table("receipts"))
    checks = property(lambda self: self.table("checks"))
    analysis_date = property(lambda self: self.table("analysis_date"))
    receipt_feed = property(lambda self: self.table("receipt_feed"))
    check_feed = property(lambda self: self.table("check_feed"))


def read_tables(spark: SparkSession, folder: str) -> Tables:
    """Tables read lazily from a folder holding one Parquet dataset per table."""
    return Tables(spark, folder)
