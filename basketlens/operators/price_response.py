"""Measure how much more customers buy when the price they pay drops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.tables import Tables

#: Logarithms of equal prices differ by less, however the price came about.
SAME = 1e-12


def price_response(tables: Tables) -> DataFrame:
    """Price elasticity per product group, with its standard error.

    An observation is what a store sold of a SKU in a month, at its mean price
    paid.  Each SKU at each store is compared only with itself over time, so
    dear and cheap goods or large and small stores do not blur the slope: that
    takes sums of squares per (store, SKU), added up per group, and no join.
    The elasticity is null where no SKU had two prices at a store, the error
    also where too few observations are left to estimate it.
    """
    sold = tables.checks.where("sku_amount is not null and sku_summ_paid is not null").select("transaction_id", "sku_id", "sku_amount", "sku_summ_paid")
    dated = tables.receipts.where("transaction_datetime is not null and transaction_store_id is not null").select(
        "transaction_id", "transaction_store_id", F.trunc(F.col("transaction_datetime").cast("date"), "month").alias("month")
    )
    grid = tables.product_grid.where("group_id is not null").select("sku_id", "group_id")
    unit = ["group_id", "transaction_store_id", "sku_id"]
    months = (
        sold.join(dated, "transaction_id").join(grid, "sku_id").groupBy(*unit, "month")
        .agg(F.sum("sku_amount").cast("double").alias("quantity"), F.sum("sku_summ_paid").cast("double").alias("paid"))
        .where("quantity > 0 and paid > 0")
        .withColumns({"x": F.log(F.col("paid") / F.col("quantity")), "y": F.log("quantity")})
    )
    n = F.count("*")
    varies = F.max("x") - F.min("x") > SAME
    units = months.groupBy(*unit).agg(
        n.alias("n"),
        F.when(varies, F.var_pop("x") * n).otherwise(0.0).alias("xx"),
        F.when(varies, F.covar_pop("x", "y") * n).otherwise(0.0).alias("xy"),
        (F.var_pop("y") * n).alias("yy"),
    )
    groups = units.groupBy("group_id").agg(
        F.sum("n").alias("observations"), (F.sum("n") - F.count("*") - 1).alias("free"), *(F.sum(c).alias(c) for c in ("xx", "xy", "yy"))
    )
    slope = F.when(F.col("xx") > 0, F.col("xy") / F.col("xx"))
    unexplained = F.greatest(F.col("yy") - slope * F.col("xy"), F.lit(0.0))
    error = F.when((F.col("xx") > 0) & (F.col("free") > 0), F.sqrt(unexplained / F.col("free") / F.col("xx")))
    return groups.select("group_id", "observations", F.round(slope, 6).alias("elasticity"), F.round(error, 6).alias("standard_error"))
