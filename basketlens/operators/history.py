"""Purchase history and purchase periods.

``purchase_history`` prices every line at its receipt's store; ``periods``
does not.  A line with no price at its store is therefore missing from the
history but still counts in the periods, and a (store, SKU) pair listed twice
in the price list counts the line twice in the history.  Periods are never
derived from the history for that reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.time import epoch_micros
from basketlens.operators.base import lines
from basketlens.tables import Tables

HISTORY_KEY = ["customer_id", "transaction_id", "transaction_datetime", "group_id"]
PAIR = ["customer_id", "group_id"]
#: Price rows (about 100 bytes each) up to which the price list is sent to every task.
BROADCAST_PRICES = 1_000_000
#: Price rows (about 25 bytes each) up to which every task gets them packed by store.
PACKED_PRICES = 8_000_000


def purchase_history(tables: Tables, *also: str) -> DataFrame:
    """Cost, gross and paid sums per (customer, receipt, time, group) over the
    lines priced at the receipt's store.  ``also`` names columns of the
    receipt to keep, such as its store.

    cost = sum of purchase price x quantity, exact.  The customer or group
    may be null; nulls form their own keys.
    """
    return _priced_lines(tables).where("price_rows > 0").groupBy(*HISTORY_KEY, *also).agg(*_priced_sums())


def _priced_sums() -> list[Column]:
    """The history's sums; a price listed twice counts its lines twice."""
    return [
        F.sum(F.col("unit_cost") * F.col("sku_amount")).cast("decimal(38,12)").alias("group_cost"),
        F.sum(F.col("sku_summ") * F.col("price_rows")).cast("decimal(22,2)").alias("group_summ"),
        F.sum(F.col("sku_summ_paid") * F.col("price_rows")).cast("decimal(22,2)").alias("group_summ_paid"),
    ]


def _priced_lines(tables: Tables) -> DataFrame:
    """``lines`` with the number of price rows for the SKU at the receipt's
    store and the sum of their purchase prices, null where there is none.

    Sent to every task, prices cost no shuffle of the lines.  Long price lists
    are packed for that: a store's prices are two arrays in the order of the
    catalogue, which is fixed in size.
    """
    key, values = ["transaction_store_id", "sku_id"], ["price_rows", "unit_cost"]
    prices = tables.stores.groupBy(*key).agg(
        F.count(F.lit(1)).cast("decimal(9,0)").alias("price_rows"), F.sum("sku_purchase_price").cast("decimal(17,2)").alias("unit_cost")
    )
    count = tables.stores.count()
    if count <= BROADCAST_PRICES:
        return lines(tables).join(F.broadcast(prices), key, "left")
    if count > PACKED_PRICES:
        return lines(tables).join(prices, key, "left")
    places = F.broadcast(
        tables.product_grid.where("sku_id is not null").select("sku_id").distinct()
        .withColumn("place", F.row_number().over(Window.orderBy("sku_id")) - 1)
    )
    cells = tables.stores.select("transaction_store_id").distinct().crossJoin(places).join(prices, key, "left")
    packed = cells.groupBy("transaction_store_id").agg(F.sort_array(F.collect_list(F.struct("place", *values))).alias("cells"))
    packed = packed.select("transaction_store_id", *[F.col(f"cells.{v}").alias(f"{v}_by_place") for v in values])
    found = lines(tables).join(places, "sku_id").join(F.broadcast(packed), "transaction_store_id", "left")
    return found.withColumns({v: F.get(f"{v}_by_place", F.col("place")) for v in values}).drop("place", *[f"{v}_by_place" for v in values])


def _line_stats() -> list[Column]:
    """Aggregates of receipt lines, priced or not: line count, smallest non-zero
    discount rate (exact), count of discounted lines and the discount depth in
    0.05-percent steps."""
    rate = F.when(
        (F.col("sku_summ") != 0) & F.col("sku_discount").isNotNull(),
        F.col("sku_discount") / F.col("sku_summ"),
    )
    nonzero = F.when(rate != 0, rate)
    # Depth in 0.05-percent steps: floor(2000 x discount / gross), exact.
    # ``div`` truncates toward zero, so a negative quotient with a remainder
    # moves down by one.
    whole = F.expr("(sku_discount * 2000) div sku_summ")
    remainder = F.expr("(sku_discount * 2000) % sku_summ")
    negative = (F.col("sku_discount") < 0) != (F.col("sku_summ") < 0)
    units = F.when(
        rate != 0,
        F.when((remainder != 0) & negative, whole - F.lit(1)).otherwise(whole),
    )
    return [
        F.count(F.lit(1)).alias("group_purchase"),
        F.min(nonzero).alias("min_rate_exact"),
        F.count_if(F.col("sku_discount") > 0).alias("discounted_lines"),
        F.min(units).alias("depth_units"),
    ]


def receipt_groups(tables: Tables) -> DataFrame:
    """What ``purchase_history`` and ``pair_line_stats`` are made of, in one pass over the lines.

    One row for each key of the history, also where no line has a price at its
    store: then ``price_rows`` is 0 and the history's sums are null.
    """
    return _priced_lines(tables).groupBy(*HISTORY_KEY).agg(
        F.coalesce(F.sum("price_rows"), F.lit(0)).cast("long").alias("price_rows"),
        *_priced_sums(),
        *_line_stats(),
    )


def priced_history(parts: DataFrame) -> DataFrame:
    """The purchase history in the rows of ``receipt_groups``."""
    return parts.where("price_rows > 0").select(*HISTORY_KEY, "group_cost", "group_summ", "group_summ_paid")


def merged_line_stats() -> list[Column]:
    """Aggregates that add up the line statistics of ``receipt_groups``."""
    return [
        F.min("transaction_datetime").alias("first_group_purchase_date"),
        F.max("transaction_datetime").alias("last_group_purchase_date"),
        F.sum("group_purchase").alias("group_purchase"),
        F.min("min_rate_exact").alias("min_rate_exact"),
        F.sum("discounted_lines").alias("discounted_lines"),
        F.min("depth_units").alias("depth_units"),
    ]


def pair_line_stats(tables: Tables, parts: DataFrame | None = None) -> DataFrame:
    """One aggregate over the unpriced lines per (customer, group), both known:
    first and last time and the line statistics; ``parts`` are stored ``receipt_groups``."""
    rows = parts if parts is not None else lines(tables)
    stats = merged_line_stats() if parts is not None else [*merged_line_stats()[:2], *_line_stats()]
    return rows.where(F.col("customer_id").isNotNull() & F.col("group_id").isNotNull()).groupBy(*PAIR).agg(*stats).withColumn(
        "span_us", epoch_micros("last_group_purchase_date") - epoch_micros("first_group_purchase_date")
    )


def group_frequency(stats: DataFrame, count: str = "group_purchase", span: str = "span_us") -> Column:
    """Days between purchases: 1.0 for a single line, else
    (seconds from first to last + 1) / (86400 x lines)."""
    span_s = F.col(span).cast("double") / F.lit(1e6)
    return (
        F.when(F.col(count) == 1, F.lit(1.0))
        .when(F.col(span).isNull(), F.lit(None).cast("double"))
        .otherwise((span_s + F.lit(1.0)) / (F.lit(86400.0) * F.col(count).cast("double")))
    )


def periods(tables: Tables, stats: DataFrame | None = None) -> DataFrame:
    """Periods mart: first and last purchase, line count, purchase interval and
    smallest non-zero discount rate (0 when none) per customer and group."""
    s = stats if stats is not None else pair_line_stats(tables)
    return s.select(
        *PAIR,
        "first_group_purchase_date",
        "last_group_purchase_date",
        F.col("group_purchase").cast("long"),
        group_frequency(s).alias("group_frequency"),
        F.coalesce(F.col("min_rate_exact").cast("double"), F.lit(0.0)).alias("group_min_discount"),
    )
