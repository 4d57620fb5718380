"""Integrity report over the base tables: keys, required values, references
and repeated price rows.

Every rule is one aggregate or one anti-join; the report always holds all
rules, with 0 violations when the data is clean.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.tables import Tables

PRIMARY_KEYS = [
    ("personal_information", "customer_id"),
    ("sku_group", "group_id"),
    ("cards", "customer_card_id"),
    ("product_grid", "sku_id"),
    ("receipts", "transaction_id"),
]
REQUIRED = [("personal_information", "customer_name"), ("stores", "transaction_store_id")]
# (child table, child column, parent table, parent key)
REFERENCES = [
    ("cards", "customer_id", "personal_information", "customer_id"),
    ("product_grid", "group_id", "sku_group", "group_id"),
    ("stores", "sku_id", "product_grid", "sku_id"),
    ("receipts", "customer_card_id", "cards", "customer_card_id"),
    ("checks", "transaction_id", "receipts", "transaction_id"),
    ("checks", "sku_id", "product_grid", "sku_id"),
]

REPORT_SCHEMA = "table_name string, column_name string, rule string, violations bigint"


def _row(table: str, column: str, rule: str, count) -> DataFrame:
    return count.select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(rule).alias("rule"),
        F.col("violations").cast("long"),
    )


def _null_count(df: DataFrame, column: str) -> DataFrame:
    return df.agg(F.count_if(F.col(column).isNull()).alias("violations"))


def _duplicate_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose (non-null) key occurs on more than one row."""
    keyed = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]))
    counts = keyed.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("violations"))


def _orphans(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    values = child.select(F.col(column).alias("_v")).where(F.col("_v").isNotNull())
    missing = values.join(parent.select(F.col(key).alias("_v")).distinct(), "_v", "left_anti")
    return missing.agg(F.count(F.lit(1)).alias("violations"))


def check_integrity(tables: Tables) -> DataFrame:
    """One row per (table_name, column_name, rule) with its violation count."""
    parts = []
    for table, column in PRIMARY_KEYS:
        df = tables.table(table)
        parts.append(_row(table, column, "null", _null_count(df, column)))
        parts.append(_row(table, column, "duplicate", _duplicate_rows(df, [column])))
    for table, column in REQUIRED:
        parts.append(_row(table, column, "null", _null_count(tables.table(table), column)))
    for child, column, parent, key in REFERENCES:
        parts.append(_row(child, column, "orphan", _orphans(tables.table(child), column, tables.table(parent), key)))
    parts.append(
        _row("stores", "transaction_store_id,sku_id", "duplicate",
             _duplicate_rows(tables.stores, ["transaction_store_id", "sku_id"]))
    )
    return reduce(DataFrame.unionByName, parts)
