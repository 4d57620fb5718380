"""How many of each month's new customers still buy later, and what they spend."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.time import ntz_literal
from basketlens.operators.base import analysis_instant_value
from basketlens.tables import Tables


def cohort_retention(tables: Tables, *, as_of: dt.datetime | None = None) -> DataFrame:
    """One row per month of first purchase and per month from then on.

    Receipts of card owners before the analysis instant count.  Months in
    which nobody of a cohort bought have their row too, up to the month of the
    latest receipt.  Receipts are summed up per card and month first.
    """
    ts = F.col("transaction_datetime")
    month = F.trunc(ts.cast("date"), "month").alias("sales_month")
    past = tables.receipts.where(ts < ntz_literal(analysis_instant_value(tables, as_of)))
    per_card = past.groupBy("customer_card_id", month).agg(F.count("*").alias("receipts"), F.sum("transaction_summ").alias("total"))
    owned = per_card.join(tables.cards.where("customer_id is not null"), "customer_card_id")
    # One row per customer; the months a customer can buy in are few.
    months = F.collect_list(F.struct("sales_month", "receipts", "total"))
    per_customer = owned.groupBy("customer_id").agg(F.min("sales_month").alias("cohort_month"), months.alias("sales"))
    # A customer with several cards has several entries for a month, but is one customer in it.
    once = per_customer.select("customer_id", "cohort_month", F.inline("sales")).groupBy("customer_id", "cohort_month", "sales_month").agg(
        F.sum("receipts").alias("receipts"), F.sum("total").alias("total")
    )
    bought = once.groupBy("cohort_month", "sales_month").agg(
        F.count("*").alias("customers"), F.sum("receipts").alias("receipts"), F.sum("total").cast("decimal(22,2)").alias("total_summ")
    )
    # From here on there is a row for each pair of months at most.
    sizes = bought.where("cohort_month = sales_month").select("cohort_month", F.col("customers").alias("cohort_size"))
    latest = bought.agg(F.max("sales_month")).first()[0]
    grid = sizes.withColumn("sales_month", F.explode(F.sequence("cohort_month", F.lit(latest).cast("date"), F.expr("interval 1 month"))))
    return grid.join(bought, ["cohort_month", "sales_month"], "left").select(
        "cohort_month", "sales_month", "cohort_size", F.coalesce("customers", F.lit(0)).alias("customers"),
        (F.coalesce("customers", F.lit(0)) / F.col("cohort_size")).alias("retention"), F.coalesce("receipts", F.lit(0)).alias("receipts"), "total_summ",
    )
