"""Test the average-check campaign on the past.

Offers are made as if it were an earlier date, from the receipts known then,
and compared with what the same customers bought next.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.time import ntz_literal
from basketlens.operators.marts import Marts
from basketlens.operators.offers import exact_number, mean_total, period_sums, reward_group, validate_period
from basketlens.sources.store import TableStore
from basketlens.tables import Tables


def offer_backtest(
    tables: Tables,
    staging: TableStore,
    *,
    cut: dt.datetime,
    days: int,
    first_date: dt.date,
    last_date: dt.date,
    k: float = 1.15,
    max_churn: float = 3,
    max_discount_share: float = 90,
    margin_share: float = 30,
) -> DataFrame:
    """One row per offer of ``average_check_offers`` as of ``cut``, with the
    customer's receipts of the following ``days``: their number, their mean
    total, whether that reached the target (compared exactly), and how many
    hold the rewarded group.

    Only receipts before ``cut`` and the other tables as they are now shape
    the offers.  Receipts without a time count nowhere.
    """
    ts = F.col("transaction_datetime")
    past = tables.with_tables(receipts=tables.receipts.where(ts < ntz_literal(cut)))
    validate_period(past, first_date, last_date)
    marts = Marts(past, as_of=cut, staging=staging)
    rewards = reward_group(past, max_churn, max_discount_share, margin_share, marts=marts)
    offers = rewards.join(period_sums(past, first_date, last_date), "customer_id")
    staging.commit("offers", {"data": offers.join(F.broadcast(tables.sku_group.select("group_id", "group_name")), "group_id")})
    offers = staging.read("offers")

    later = tables.receipts.where((ts >= ntz_literal(cut)) & (ts < ntz_literal(cut + dt.timedelta(days=days))))
    followup = later.join(tables.cards, "customer_card_id").join(offers.select("customer_id", "group_id"), "customer_id").select(
        "customer_id", "group_id", "transaction_id", "transaction_summ"
    )
    rewarded = tables.checks.select("transaction_id", "sku_id").join(tables.product_grid.select("sku_id", "group_id"), "sku_id")
    rewarded = followup.join(rewarded, ["transaction_id", "group_id"], "left_semi").groupBy("customer_id").agg(F.count("*").alias("with_group"))
    bought = followup.groupBy("customer_id").agg(F.count("*").alias("n"), F.sum("transaction_summ").alias("total"), F.count("transaction_summ").alias("known"))

    # total / known >= k x summ_total / summ_count, multiplied out.
    def times(total: str, count: str) -> F.Column:
        return F.col(total).cast("decimal(22,2)") * F.col(count).cast("decimal(10,0)")

    reached = (F.col("known") > 0) & (F.col("summ_count") > 0) & (times("total", "summ_count") >= exact_number(k) * times("summ_total", "known"))
    return offers.join(bought, "customer_id", "left").join(rewarded, "customer_id", "left").select(
        "customer_id",
        (mean_total(F.col("summ_total"), F.col("summ_count")) * F.lit(float(k))).alias("required_check_measure"),
        "group_name",
        "offer_discount_depth",
        F.coalesce("n", F.lit(0)).cast("long").alias("followup_receipts"),
        mean_total(F.col("total"), F.col("known")).alias("followup_average_check"),
        F.coalesce(reached, F.lit(False)).alias("target_reached"),
        F.coalesce("with_group", F.lit(0)).cast("long").alias("reward_group_receipts"),
    )
