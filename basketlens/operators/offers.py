"""Personalised offers: raise the average check, raise visit frequency, cross-sell.

Share parameters (``max_discount_share``, ``margin_share``, ``max_sku_share``)
and the offered depth are percentages, while the marts hold fractions.  The
depth of a pair is floor(100 x minimum discount / 0.05) x 0.05 percent, taken
from the exact per-pair step count of the groups mart, so a 29 % minimum
discount offers 29.00 and not 28.95.  Margin tests cross-multiply instead of
dividing, so they are exact too.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.time import MICROS_PER_DAY, epoch_micros, ntz_literal
from basketlens.operators.customers import customer_activity, latest_receipts
from basketlens.operators.marts import Marts
from basketlens.tables import Tables

DEPTH_STEP = Decimal("0.05")
DEPTH_TYPE = "decimal(10,2)"


def exact_number(x) -> Column:
    """An exact decimal literal for a Python number (floats via their text)."""
    d = Decimal(str(x))
    _, digits, exp = d.as_tuple()
    scale = max(-exp, 0)
    precision = max(len(digits), scale + 1)
    return F.lit(d).cast(f"decimal({min(precision + 1, 38)},{scale})")


def _depth(units: Column) -> Column:
    return (units.cast("decimal(20,0)") * exact_number(DEPTH_STEP)).cast(DEPTH_TYPE)


def _marts(tables: Tables, marts: Marts | None) -> Marts:
    return marts if marts is not None else Marts(tables)


# ---------------------------------------------------------------- targets


def _receipt_span(tables: Tables) -> tuple[dt.datetime | None, dt.datetime | None]:
    row = tables.receipts.agg(
        F.min("transaction_datetime").alias("lo"), F.max("transaction_datetime").alias("hi")
    ).first()
    return row["lo"], row["hi"]


def validate_period(tables: Tables, first_date: dt.date, last_date: dt.date) -> None:
    """Fail unless the dates are in order and overlap the receipts' dates."""
    if first_date > last_date:
        raise ValueError(f"first_date {first_date} is after last_date {last_date}")
    lo, hi = _receipt_span(tables)
    if lo is None or hi is None:
        raise ValueError("receipts hold no timed receipt")
    if last_date < lo.date():
        raise ValueError(f"last_date {last_date} is before the first receipt ({lo.date()})")
    if first_date > hi.date():
        raise ValueError(f"first_date {first_date} is after the last receipt ({hi.date()})")


def mean_total(total: Column, count: Column) -> Column:
    """The mean of receipt totals; their sum is cut to 22 digits, so that the quotient keeps 18 decimals."""
    return F.try_divide(total.cast("decimal(22,2)"), count.cast("decimal(20,0)")).cast("double")


def period_sums(tables: Tables, first_date: dt.date, last_date: dt.date) -> DataFrame:
    """Per customer the sum and number of known receipt totals from first_date
    00:00 up to last_date 00:00, for everyone with a receipt then."""
    in_range = tables.receipts.where(
        (F.col("transaction_datetime") >= ntz_literal(first_date))
        & (F.col("transaction_datetime") <= ntz_literal(last_date))
    )
    per_card = in_range.groupBy("customer_card_id").agg(
        F.sum("transaction_summ").alias("summ_total"), F.count("transaction_summ").alias("summ_count")
    )
    owned = per_card.join(tables.cards, "customer_card_id", "inner").where(F.col("customer_id").isNotNull())
    return owned.groupBy("customer_id").agg(F.sum("summ_total").alias("summ_total"), F.sum("summ_count").alias("summ_count"))


def target_check_by_period(
    tables: Tables, first_date: dt.date, last_date: dt.date, k: float, *, validate: bool = True
) -> DataFrame:
    """k x mean receipt total per customer over receipts from first_date
    00:00 up to last_date 00:00 (so later receipts of the last day are out)."""
    if validate:
        validate_period(tables, first_date, last_date)
    mean = mean_total(F.col("summ_total"), F.col("summ_count"))
    return period_sums(tables, first_date, last_date).select("customer_id", (mean * F.lit(float(k))).alias("required_check_measure"))


def _check_n(n: int) -> None:
    if n <= 0:
        raise ValueError("n must be a positive integer")


def target_check_by_count(tables: Tables, n: int, k: float) -> DataFrame:
    """k x mean total of each customer's latest n receipts."""
    _check_n(n)
    top = latest_receipts(tables, n).where(F.col("customer_id").isNotNull())
    mean = mean_total(F.sum("transaction_summ"), F.count("transaction_summ"))
    return top.groupBy("customer_id").agg((mean * F.lit(float(k))).alias("required_check_measure"))


def target_check(
    tables: Tables,
    method: int,
    first_date: dt.date | None = None,
    last_date: dt.date | None = None,
    n: int | None = None,
    k: float = 1.0,
) -> DataFrame:
    """Method 1: ``target_check_by_period``.  Method 2: ``target_check_by_count``
    for every card holder, null for holders without receipts."""
    if method == 1:
        if first_date is None or last_date is None:
            raise ValueError("method 1 needs first_date and last_date")
        return target_check_by_period(tables, first_date, last_date, k)
    if method == 2:
        if n is None:
            raise ValueError("method 2 needs n")
        _check_n(n)
        holders = tables.cards.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
        return holders.join(target_check_by_count(tables, n, k), "customer_id", "left")
    raise ValueError(f"unknown target check method {method!r}; use 1 (period) or 2 (count)")


# ---------------------------------------------------------------- reward


def reward_group(
    tables: Tables,
    max_churn: float,
    max_discount_share: float,
    margin_share: float,
    *,
    marts: Marts | None = None,
) -> DataFrame:
    """The group each customer is rewarded on and its discount depth.

    Candidates are pairs with churn <= max_churn, discount share (percent)
    strictly below max_discount_share and a depth within margin_share percent
    of the pair's gross margin rate; the candidate with the highest affinity
    (unknown first, then smallest group id) wins.  Filtering comes first, so
    a customer falls back to the next group when the best one fails.
    """
    m = _marts(tables, marts)
    g = m.groups_with_offer_inputs
    depth = _depth(F.col("depth_units"))
    gross = F.col("gross_sum")
    lhs = depth.cast("decimal(38,4)") * gross.cast("decimal(30,2)")
    rhs = exact_number(margin_share) * F.col("gross_margin_sum").cast("decimal(30,12)")
    margin_ok = F.when(gross > 0, lhs <= rhs).when(gross < 0, lhs >= rhs).otherwise(F.lit(False))
    candidates = g.where(
        (F.col("group_churn_rate") <= F.lit(float(max_churn)))
        & (F.lit(100) * F.col("discounted_lines").cast("decimal(20,0)")
           < exact_number(max_discount_share) * F.col("group_purchase").cast("decimal(20,0)"))
        & F.col("depth_units").isNotNull()
        & margin_ok
    ).join(m.customers.select("customer_id"), "customer_id", "left_semi")
    best = Window.partitionBy("customer_id").orderBy(
        F.col("group_affinity_index").desc_nulls_first(), F.col("group_id").asc()
    )
    return (
        candidates.withColumn("_rn", F.row_number().over(best))
        .where(F.col("_rn") == 1)
        .select("customer_id", "group_id", depth.alias("offer_discount_depth"))
    )


def _with_group_name(df: DataFrame, tables: Tables) -> DataFrame:
    # sku_group is a fixed catalogue of product groups: safe to broadcast.
    return df.join(F.broadcast(tables.sku_group.select("group_id", "group_name")), "group_id", "inner")


def average_check_offers(
    tables: Tables,
    *,
    method: int = 1,
    first_date: dt.date | None = None,
    last_date: dt.date | None = None,
    n: int | None = None,
    k: float = 1.15,
    max_churn: float = 3,
    max_discount_share: float = 90,
    margin_share: float = 30,
    marts: Marts | None = None,
    target: DataFrame | None = None,
) -> DataFrame:
    """Offers that raise the average check: target check, rewarded group and
    its discount depth for every customer with both.  ``target`` supplies a
    ``target_check`` already computed."""
    if target is None:
        target = target_check(tables, method, first_date, last_date, n, k)  # validates first
    m = _marts(tables, marts)
    reward = reward_group(tables, max_churn, max_discount_share, margin_share, marts=m)
    joined = _with_group_name(reward.join(target, "customer_id", "inner"), tables)
    return joined.select("customer_id", "required_check_measure", "group_name", "offer_discount_depth")


# ---------------------------------------------------------------- visits


def _visit_count(first_ts: dt.datetime, last_ts: dt.datetime, added: int, per_day: bool) -> Column:
    span_us = epoch_micros(ntz_literal(last_ts)) - epoch_micros(ntz_literal(first_ts))
    span = span_us.cast("double") / F.lit(1e6)
    if per_day:
        span = span / F.lit(86400.0)
    # frequency in days = span_c / receipts_c
    freq_days = F.col("span_us").cast("double") / F.lit(float(MICROS_PER_DAY)) / F.col("receipts").cast("double")
    count = F.when(F.col("span_us") > 0, F.round(span / freq_days) + F.lit(int(added)))
    return count.cast("long")


def target_visits(
    tables: Tables, first_ts: dt.datetime, last_ts: dt.datetime, added: int, *, corrected: bool = False,
    activity: DataFrame | None = None,
) -> DataFrame:
    """Required visits in a period per customer: round(span / usual interval)
    + added, null when the interval is 0 or unknown.

    By default the span is in seconds over an interval in days, which makes
    the count 86,400 times too large; ``corrected=True`` takes the span in
    days.  Timestamps are not checked.
    """
    act = (activity if activity is not None else customer_activity(tables)).where(F.col("customer_id").isNotNull())
    return act.select(
        "customer_id",
        ntz_literal(first_ts).alias("start_date"),
        ntz_literal(last_ts).alias("end_date"),
        _visit_count(first_ts, last_ts, added, corrected).alias("required_transaction_count"),
    )


def visit_frequency_offers(
    tables: Tables,
    first_ts: dt.datetime,
    last_ts: dt.datetime,
    added: int = 1,
    max_churn: float = 3,
    max_transaction_share: float = 90,
    margin_share: float = 30,
    *,
    corrected: bool = False,
    marts: Marts | None = None,
) -> DataFrame:
    """Offers that raise visit frequency: required visits, rewarded group and
    depth per customer.

    By default the dates are passed to ``target_visits`` swapped, as the
    established campaign rule does: start_date holds last_ts and the count is
    negative and 86,400 times too large.  ``corrected=True`` keeps the dates
    in order and counts in days; only that count is usable in a campaign.
    """
    m = _marts(tables, marts)
    if corrected:
        visits = target_visits(tables, first_ts, last_ts, added, corrected=True, activity=m.customer_activity)
    else:
        visits = target_visits(tables, last_ts, first_ts, added, activity=m.customer_activity)
    reward = reward_group(tables, max_churn, max_transaction_share, margin_share, marts=m)
    joined = _with_group_name(visits.join(reward, "customer_id", "inner"), tables)
    return joined.select(
        "customer_id", "start_date", "end_date", "required_transaction_count", "group_name", "offer_discount_depth"
    )


# ---------------------------------------------------------------- cross-sell


def _grid(tables: Tables) -> DataFrame:
    return tables.product_grid.select("sku_id", "group_id")


def sku_share(tables: Tables, *, corrected: bool = False, marts: Marts | None = None) -> DataFrame:
    """Per (customer, group) of the priced history and SKU of that group.

    By default the share is 1 / (catalogue SKUs in the group), whatever the
    customer bought.  ``corrected=True`` gives the share of the pair's
    receipts that hold a line of the SKU (0 for SKUs never bought).
    """
    m = _marts(tables, marts)
    pairs = (
        m.purchase_history.where(F.col("customer_id").isNotNull() & F.col("group_id").isNotNull())
        .groupBy("customer_id", "group_id")
        .agg(F.count(F.lit(1)).alias("receipts"))
    )
    grid = _grid(tables).where(F.col("group_id").isNotNull())
    group_size = grid.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_skus"))
    # The catalogue is fixed in size, so each pair expands to its group's SKUs
    # through a broadcast of the catalogue.
    expanded = pairs.join(F.broadcast(grid), "group_id", "inner").join(F.broadcast(group_size), "group_id", "inner")
    if not corrected:
        return expanded.select(
            "customer_id", "group_id", "sku_id", (F.lit(1.0) / F.col("group_skus").cast("double")).alias("sku_share")
        )
    # What a pair bought joins before the pair expands to all SKUs of its group,
    # which are many more rows and so never shuffled.
    held = _receipts_holding_sku(tables, m).groupBy("customer_id", "group_id").agg(
        F.map_from_entries(F.collect_list(F.struct("sku_id", "holding"))).alias("held")
    )
    holding = F.coalesce(F.try_element_at("held", F.col("sku_id")), F.lit(0))
    return pairs.join(held, ["customer_id", "group_id"], "left").join(F.broadcast(grid), "group_id", "inner").select(
        "customer_id", "group_id", "sku_id", (holding.cast("double") / F.col("receipts").cast("double")).alias("sku_share")
    )


def _receipts_holding_sku(tables: Tables, m: Marts, pairs: DataFrame | None = None) -> DataFrame:
    """Per (customer, group, SKU): the pair's history receipts with a line of the SKU; of all ``pairs``, or only of these."""
    receipts = m.purchase_history.where(F.col("customer_id").isNotNull() & F.col("group_id").isNotNull())
    if pairs is not None:
        receipts = receipts.join(pairs, ["customer_id", "group_id"], "left_semi")
    sku_lines = tables.checks.select("transaction_id", "sku_id").join(_grid(tables), "sku_id", "inner")
    return (
        receipts.select("customer_id", "group_id", "transaction_id")
        .join(sku_lines, ["transaction_id", "group_id"], "inner")
        .distinct()
        .groupBy("customer_id", "group_id", "sku_id")
        .agg(F.count(F.lit(1)).alias("holding"))
    )


def _top_groups(m: Marts, groups_count: int, max_churn: float, max_stability: float) -> DataFrame:
    g = m.groups.where(
        (F.col("group_churn_rate") <= F.lit(float(max_churn)))
        & (F.col("group_stability_index") < F.lit(float(max_stability)))
    )
    order = Window.partitionBy("customer_id").orderBy(
        F.col("group_affinity_index").desc_nulls_first(), F.col("group_id").asc()
    )
    top = g.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= groups_count)
    stores = m.customers.select("customer_id", "customer_primary_store")
    return top.join(stores, "customer_id", "inner").select("customer_id", "group_id", "customer_primary_store")


def _priced_skus(tables: Tables) -> DataFrame:
    """Price rows with their SKU's group, ranked per (store, group) by margin
    (unknown first, then higher margin, then smaller SKU id)."""
    rows = tables.stores.join(F.broadcast(_grid(tables)), "sku_id", "inner").select(
        F.col("transaction_store_id").alias("customer_primary_store"),
        "group_id",
        "sku_id",
        (F.col("sku_retail_price") - F.col("sku_purchase_price")).alias("sku_margin"),
    )
    order = Window.partitionBy("customer_primary_store", "group_id").orderBy(
        F.col("sku_margin").desc_nulls_first(), F.col("sku_id").asc()
    )
    return rows.withColumn("sku_rank", F.row_number().over(order))


def cross_sell_sku(
    tables: Tables,
    groups_count: int = 3,
    max_churn: float = 3,
    max_stability: float = 0.8,
    max_sku_share: float = 100,
    *,
    corrected: bool = False,
    marts: Marts | None = None,
) -> DataFrame:
    """One SKU per customer: the highest-margin SKU priced at the customer's
    primary store within their top ``groups_count`` stable groups, skipping
    SKUs whose share (percent) exceeds ``max_sku_share``."""
    m = _marts(tables, marts)
    top = _top_groups(m, groups_count, max_churn, max_stability)
    ranked = _priced_skus(tables)
    cap = exact_number(max_sku_share)
    if not corrected:
        # The share depends on the group only: a group either keeps all its
        # SKUs or none, so the best SKU per (store, group) decides.
        grid = _grid(tables).where(F.col("group_id").isNotNull())
        allowed = grid.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_skus")).where(
            F.lit(100) <= cap * F.col("group_skus").cast("decimal(20,0)")
        )
        candidates = (
            top.join(F.broadcast(allowed.select("group_id")), "group_id", "left_semi")
            .join(ranked.where(F.col("sku_rank") == 1), ["customer_primary_store", "group_id"], "inner")
        )
    else:
        # SKUs over the cap are a subset of what the pair bought.  With e price
        # rows of such SKUs at the store, the best allowed row ranks within the
        # first e + 1 of its (store, group): join only those, then drop the
        # excluded SKUs.
        receipts = (
            m.purchase_history.where(F.col("customer_id").isNotNull() & F.col("group_id").isNotNull())
            .groupBy("customer_id", "group_id")
            .agg(F.count(F.lit(1)).alias("receipts"))
        )
        excluded = (
            _receipts_holding_sku(tables, m, top)
            .join(receipts, ["customer_id", "group_id"], "inner")
            .where(F.lit(100) * F.col("holding").cast("decimal(20,0)") > cap * F.col("receipts").cast("decimal(20,0)"))
            .select("customer_id", "group_id", "sku_id")
        )
        excluded_rows = (
            excluded.join(top, ["customer_id", "group_id"], "inner")
            .join(ranked, ["customer_primary_store", "group_id", "sku_id"], "inner")
            .groupBy("customer_id", "group_id")
            .agg(F.count(F.lit(1)).alias("_excluded"))
        )
        reach = top.join(excluded_rows, ["customer_id", "group_id"], "left").withColumn(
            "_reach", F.coalesce(F.col("_excluded"), F.lit(0)) + F.lit(1)
        )
        candidates = (
            reach.join(ranked, ["customer_primary_store", "group_id"], "inner")
            .where(F.col("sku_rank") <= F.col("_reach"))
            .join(excluded, ["customer_id", "group_id", "sku_id"], "left_anti")
        )
    best = Window.partitionBy("customer_id").orderBy(F.col("sku_margin").desc_nulls_first(), F.col("sku_id").asc())
    return (
        candidates.withColumn("_rn", F.row_number().over(best))
        .where(F.col("_rn") == 1)
        .select("customer_id", "sku_id")
    )


def cross_sell_offers(
    tables: Tables,
    groups_count: int = 3,
    max_churn: float = 3,
    max_stability: float = 0.8,
    max_sku_share: float = 100,
    margin_share: float = 10,
    *,
    corrected: bool = False,
    marts: Marts | None = None,
) -> DataFrame:
    """Cross-sell offers: the chosen SKU at every price row of it at the
    customer's primary store, at its group's depth, kept when margin_share
    percent of the SKU's margin rate covers the depth.  The margin is tested
    after the SKU is chosen, with no fallback; a repeated price row repeats
    the offer."""
    m = _marts(tables, marts)
    chosen = cross_sell_sku(
        tables, groups_count, max_churn, max_stability, max_sku_share, corrected=corrected, marts=m
    )
    stores = m.customers.select("customer_id", "customer_primary_store")
    prices = tables.stores.select(
        F.col("transaction_store_id").alias("customer_primary_store"), "sku_id", "sku_retail_price", "sku_purchase_price"
    )
    grid = tables.product_grid.select("sku_id", "sku_name", "group_id")
    depth_units = m.groups_with_offer_inputs.select("customer_id", "group_id", "depth_units")
    rows = (
        chosen.join(stores, "customer_id", "inner")
        .join(prices, ["customer_primary_store", "sku_id"], "inner")
        .join(F.broadcast(grid), "sku_id", "inner")
        .join(depth_units, ["customer_id", "group_id"], "inner")
    )
    depth = _depth(F.col("depth_units"))
    retail = F.col("sku_retail_price")
    lhs = exact_number(margin_share) * (retail - F.col("sku_purchase_price")).cast("decimal(14,2)")
    rhs = depth * retail
    keep = F.when(retail > 0, lhs >= rhs).when(retail < 0, lhs <= rhs).otherwise(F.lit(False))
    return rows.where(F.col("depth_units").isNotNull() & keep).select(
        "customer_id", "sku_name", depth.alias("offer_discount_depth")
    )
