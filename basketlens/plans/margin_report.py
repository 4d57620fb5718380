"""Sales, margin, receipts and buyers per store, product group and month, with every subtotal."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.groups import margin_term
from basketlens.sources.store import TableStore

DIMENSIONS = {"store": "transaction_store_id", "group": "group_id", "month": "sales_month"}
SUMS = {"receipts": "long", "paid": "decimal(32,2)", "margin": "decimal(38,12)"}


def _sums() -> list[F.Column]:
    return [F.sum(name).cast(kind).alias(name) for name, kind in SUMS.items()]


def _levels(rows: DataFrame, levels: list[tuple[str, ...]]) -> DataFrame:
    """The figures of each level, a subset of the dimensions.

    ``grouping`` tells a subtotal from a value that is null itself.  Each
    customer is marked on one row of each of a level's cells, so that buyers
    are added up like the other figures, and only sums are shuffled by cell.
    """
    names = list(DIMENSIONS)
    # Rows without an owner are no buyers and go anywhere.
    known = F.col("customer_id").isNotNull()
    spread = F.when(~known, F.xxhash64(*(DIMENSIONS[n] for n in names)))
    rows = rows.withColumn("_spread", spread).repartition("customer_id", "_spread")
    marks = {",".join(level): f"_buyers{i}" for i, level in enumerate(levels)}
    for level, mark in marks.items():
        cell = [DIMENSIONS[n] for n in level.split(",")]
        first = F.row_number().over(Window.partitionBy("customer_id", "_spread", *cell).orderBy(*cell)) == 1
        rows = rows.withColumn(mark, (known & first).cast("long"))
    summed = rows.groupingSets([[rows[DIMENSIONS[n]] for n in level] for level in levels], *(rows[DIMENSIONS[n]] for n in names)).agg(
        F.array_join(F.array_compact(F.array(*(F.when(F.grouping(DIMENSIONS[n]) == 0, F.lit(n)) for n in names))), ",").alias("level"),
        *(F.sum(mark).alias(mark) for mark in marks.values()),
        F.sum("visits").alias("visits"),
        *_sums(),
    )
    summed = summed.withColumn("receipts", F.when(F.contains("level", F.lit("group")), F.col("receipts")).otherwise(F.col("visits")))
    return _report(summed.withColumn("customers", F.coalesce(*(F.when(F.col("level") == level, F.col(mark)) for level, mark in marks.items()))))


def _report(rows: DataFrame) -> DataFrame:
    kinds = {"transaction_store_id": "long", "group_id": "long", "sales_month": "date"}
    dimensions = [(F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in kinds.items()]
    return rows.select("level", *dimensions, F.coalesce("receipts", F.lit(0)).alias("receipts"), "customers", "paid", "margin")


def margin_report(history: DataFrame, staging: TableStore) -> DataFrame:
    """All eight subsets of store, group and month over a purchase history that keeps its receipts' stores.

    A receipt holds several groups but has one store and one month.  So levels
    with the group count history rows, and the others count receipts, each
    marked on one of its rows: neither needs a distinct count of receipts.
    """
    month = F.trunc(F.col("transaction_datetime").cast("date"), "month")
    receipt = Window.partitionBy("transaction_id", "customer_id", "transaction_store_id", "sales_month").orderBy("group_id")
    lines = history.select("*", month.alias("sales_month"), F.col("group_summ_paid").alias("paid"), margin_term().alias("margin"))
    lines = lines.withColumn("visit", (F.row_number().over(receipt) == 1).cast("long"))

    sales = lines.groupBy("customer_id", *DIMENSIONS.values()).agg(
        F.count("*").alias("receipts"), F.sum("visit").alias("visits"), F.sum("paid").cast("decimal(32,2)").alias("paid"), F.sum("margin").cast("decimal(38,12)").alias("margin")
    )
    staging.commit("sales", {"data": sales})
    sales = staging.read("sales")
    total = sales.withColumn("receipts", F.col("visits")).agg(F.lit("total").alias("level"), F.count_distinct("customer_id").alias("customers"), *_sums())
    levels = [level for size in (3, 2, 1) for level in combinations(DIMENSIONS, size)]
    return _levels(sales, levels).unionByName(_report(total))
