"""Customer x product-group metrics and the groups mart.

The mart takes all figures of a customer from one shuffle of their receipts'
groups.  For very busy customers, and for single measures, per-customer range
counts and per-pair gap sequences go through ``basketlens.functions.sequences``,
which splits every key by day so that no single task sorts a hot customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.sequences import gap_summary, windowed_totals
from basketlens.functions.time import MICROS_PER_DAY, epoch_micros, micros_to_days, ntz_literal
from basketlens.operators.base import analysis_instant_value, tasks_for
from basketlens.operators.history import (
    PAIR, group_frequency, merged_line_stats, pair_line_stats, priced_history, purchase_history, receipt_groups,
)
from basketlens.tables import Tables

GROUP_COLUMNS = [
    "customer_id",
    "group_id",
    "group_affinity_index",
    "group_churn_rate",
    "group_stability_index",
    "group_margin",
    "group_discount_share",
    "group_minimum_discount",
    "group_average_discount",
]

#: History rows up to which one task takes all of a customer's.
BUSY_ROWS = 500_000

# Exact per-pair inputs of the offer rules, kept beside the mart's columns.
OFFER_INPUT_COLUMNS = ["depth_units", "gross_margin_sum", "gross_sum", "discounted_lines", "group_purchase"]


def _history(tables: Tables, history: DataFrame | None) -> DataFrame:
    return history if history is not None else purchase_history(tables)


def _stats(tables: Tables, stats: DataFrame | None) -> DataFrame:
    return stats if stats is not None else pair_line_stats(tables)


def margin_term() -> F.Column:
    # decimal(22,2) - decimal(30,12) stays at scale 12; the sum is decimal(38,12).
    return F.when(
        F.col("group_summ_paid").isNotNull() & F.col("group_cost").isNotNull(),
        F.col("group_summ_paid").cast("decimal(22,2)") - F.col("group_cost").cast("decimal(30,12)"),
    )


def history_sums() -> list[F.Column]:
    """Margin, paid and gross sums, and the gross margin sum used by the reward rule."""
    return [
        F.sum(margin_term()).cast("decimal(38,12)").alias("group_margin"),
        F.sum("group_summ_paid").alias("paid_sum"),
        F.sum("group_summ").alias("gross_sum"),
        F.sum(F.col("group_summ").cast("decimal(22,2)") - F.col("group_cost").cast("decimal(30,12)")).alias("gross_margin_sum"),
    ]


def pair_history_stats(history: DataFrame) -> DataFrame:
    """One aggregate of the priced history per (customer, group), both known:
    timed receipts, latest time, margin, paid and gross sums, and the
    gross margin sum used by the reward rule."""
    return (
        history.where(F.col("customer_id").isNotNull() & F.col("group_id").isNotNull())
        .groupBy(*PAIR)
        .agg(
            F.count("transaction_datetime").alias("timed_receipts"),
            F.max("transaction_datetime").alias("last_priced_purchase"),
            *history_sums(),
        )
    )


def _activity(tables: Tables, corrected: bool, history: DataFrame | None, stats: DataFrame | None) -> DataFrame:
    h = _history(tables, history).where(F.col("customer_id").isNotNull())
    per_instant = h.withColumn("t", epoch_micros("transaction_datetime")).groupBy("customer_id", "t")
    if corrected:
        events = per_instant.agg(F.count_distinct("transaction_id").alias("w"))
    else:
        events = per_instant.agg(F.count(F.lit(1)).alias("w"))
    windows = _stats(tables, stats).select(
        *PAIR,
        epoch_micros("first_group_purchase_date").alias("lo"),
        epoch_micros("last_group_purchase_date").alias("hi"),
    )
    return windowed_totals(events, windows, ["customer_id"], ["group_id"], out="group_activity").select(
        *PAIR, "group_activity"
    )


def period_activity(
    tables: Tables, *, corrected: bool = False, history: DataFrame | None = None, stats: DataFrame | None = None
) -> DataFrame:
    """Per pair of ``periods``: the customer's purchase-history rows, in any
    group, timed within the pair's first-to-last purchase window (inclusive).

    History rows are (receipt, group) rows, so a receipt counts once per group
    it holds.  ``corrected=True`` counts distinct receipts instead.
    """
    return _activity(tables, corrected, history, stats)


def group_affinity(
    tables: Tables, *, corrected: bool = False, history: DataFrame | None = None, stats: DataFrame | None = None
) -> DataFrame:
    """Affinity per pair of ``periods``: the pair's line count over the
    customer's activity in the pair's window (can exceed 1).

    ``corrected=True`` gives the share of the customer's receipts in the
    window that contain the group, always within 0..1; receipts without a time
    lie in no window.
    """
    h = _history(tables, history)
    s = _stats(tables, stats)
    act = _activity(tables, corrected, h, s)
    if corrected:
        numer = pair_history_stats(h).select(*PAIR, F.col("timed_receipts").alias("_num"))
        base = act.join(numer, PAIR, "left").withColumn("_num", F.coalesce("_num", F.lit(0)))
    else:
        base = act.join(s.select(*PAIR, F.col("group_purchase").alias("_num")), PAIR, "inner")
    return base.select(
        *PAIR,
        F.try_divide(F.col("_num").cast("double"), F.col("group_activity").cast("double")).alias("group_affinity_index"),
    )


def _churn_column(instant_us, last_col: str = "last_priced_purchase") -> F.Column:
    idle_days = micros_to_days(instant_us - epoch_micros(last_col))
    return F.try_divide(idle_days, F.col("group_frequency"))


def group_churn(
    tables: Tables, *, as_of: dt.datetime | None = None,
    history: DataFrame | None = None, stats: DataFrame | None = None,
) -> DataFrame:
    """Days since the pair's last priced purchase over its purchase interval."""
    instant_us = epoch_micros(ntz_literal(analysis_instant_value(tables, as_of)))
    s = _stats(tables, stats)
    freq = s.select(*PAIR, group_frequency(s).alias("group_frequency"))
    last = pair_history_stats(_history(tables, history)).select(*PAIR, "last_priced_purchase")
    return freq.join(last, PAIR, "inner").select(*PAIR, _churn_column(instant_us).alias("group_churn_rate"))


def group_stability(
    tables: Tables, *, history: DataFrame | None = None, stats: DataFrame | None = None
) -> DataFrame:
    """Mean over consecutive priced purchases of |gap / interval - 1|; 1 when
    the pair has fewer than two timed history rows.  Lower is steadier."""
    h = _history(tables, history)
    s = _stats(tables, stats)
    freq = s.select(*PAIR, group_frequency(s).alias("group_frequency"))
    rows = (
        h.where(F.col("customer_id").isNotNull() & F.col("group_id").isNotNull())
        .select(*PAIR, epoch_micros("transaction_datetime").alias("t"))
        .join(freq, PAIR, "inner")
    )

    def term(gap_us):
        return F.abs(micros_to_days(gap_us) / F.col("group_frequency") - F.lit(1.0))

    gaps = gap_summary(rows, PAIR, term, carry=("group_frequency",))
    present = freq.join(pair_history_stats(h).select(*PAIR), PAIR, "inner")
    return present.join(gaps, PAIR, "left").select(
        *PAIR,
        F.when(F.coalesce(F.col("gaps"), F.lit(0)) == 0, F.lit(1.0))
        .otherwise(F.col("gap_sum") / F.col("gaps").cast("double"))
        .alias("group_stability_index"),
    )


def group_margin(tables: Tables, *, history: DataFrame | None = None) -> DataFrame:
    """Sum of (paid - cost) over each pair's whole priced history."""
    return pair_history_stats(_history(tables, history)).select(*PAIR, "group_margin")


def _recent_cutoff(tables: Tables, days: int, as_of: dt.datetime | None) -> F.Column:
    instant = analysis_instant_value(tables, as_of)
    return ntz_literal(instant.date() - dt.timedelta(days=days))


def group_margin_last_days(
    tables: Tables, days: int, *, as_of: dt.datetime | None = None, history: DataFrame | None = None
) -> DataFrame:
    """Margin over history rows at or after midnight of (analysis date - days),
    with no upper bound; pairs with no such row are absent."""
    h = _history(tables, history).where(F.col("transaction_datetime") >= _recent_cutoff(tables, days, as_of))
    return group_margin(tables, history=h)


def group_margin_last_n(tables: Tables, n: int, *, history: DataFrame | None = None) -> DataFrame:
    """Margin over each pair's latest ``n`` history rows (time descending,
    unknown times first, then higher transaction id)."""
    if n <= 0:
        raise ValueError("n must be a positive integer")
    h = _history(tables, history).where(F.col("customer_id").isNotNull() & F.col("group_id").isNotNull())
    latest = Window.partitionBy(*PAIR).orderBy(
        F.col("transaction_datetime").desc_nulls_first(), F.col("transaction_id").desc()
    )
    top = h.withColumn("_rn", F.row_number().over(latest)).where(F.col("_rn") <= n).drop("_rn")
    return group_margin(tables, history=top)


def group_discounts(
    tables: Tables, *, history: DataFrame | None = None, stats: DataFrame | None = None
) -> DataFrame:
    """Per pair of ``periods``: share of discounted lines, smallest discount
    rate (null when 0) and paid / gross over the priced history (1 means no
    discount)."""
    s = _stats(tables, stats)
    hist = pair_history_stats(_history(tables, history)).select(*PAIR, "paid_sum", "gross_sum")
    return s.join(hist, PAIR, "left").select(
        *PAIR,
        (F.col("discounted_lines").cast("double") / F.col("group_purchase").cast("double")).alias("group_discount_share"),
        F.when(F.col("min_rate_exact") != 0, F.col("min_rate_exact").cast("double")).alias("group_minimum_discount"),
        F.try_divide(F.col("paid_sum").cast("double"), F.col("gross_sum").cast("double")).alias("group_average_discount"),
    )


def _figures_by_customer(parts: DataFrame) -> DataFrame:
    """The figures behind the mart, from one shuffle of ``receipt_groups`` by customer.

    How many history rows a customer has up to a time never falls with time.
    So a pair's activity is the highest such count among its own rows less the
    lowest count of earlier ones.
    """
    time, priced = epoch_micros("transaction_datetime"), F.col("priced")
    # Repartitioned first, so that only stored columns are shuffled, the two wider than needed here in a short form.
    tasks = tasks_for(parts, parts.count())
    short = parts.withColumns({"priced": F.col("price_rows") > 0, "min_rate_exact": F.col("min_rate_exact").cast("double")}).drop("price_rows")
    rows = short.where(F.col("customer_id").isNotNull()).repartition(*([tasks] if tasks else []), "customer_id").withColumn("_t", time).withColumn("_w", (priced & F.col("_t").isNotNull()).cast("long"))
    so_far = Window.partitionBy("customer_id").orderBy("_t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_upto", F.sum("_w").over(so_far)).withColumn("_before", F.col("_upto") - F.sum("_w").over(Window.partitionBy("customer_id", "_t")))
    earlier = Window.partitionBy(*PAIR).orderBy("_t").rowsBetween(Window.unboundedPreceding, -1)
    pair = Window.partitionBy(*PAIR)
    rows = (
        rows.where(F.col("group_id").isNotNull())
        .withColumn("_gap", F.when(F.col("_w") > 0, F.col("_t") - F.last(F.when(F.col("_w") > 0, F.col("_t")), ignorenulls=True).over(earlier)))
        .withColumn("_lines", F.sum("group_purchase").over(pair))
        .withColumn("_span", F.max("_t").over(pair) - F.min("_t").over(pair))
    )
    frequency = group_frequency(rows, "_lines", "_span")
    timed = F.col("_t").isNotNull()
    found = rows.groupBy(*PAIR).agg(
        *merged_line_stats(),
        *history_sums(),
        F.max(F.when(priced, F.col("transaction_datetime"))).alias("last_priced_purchase"),
        F.coalesce(F.max(F.when(timed, F.col("_upto"))) - F.min(F.when(timed, F.col("_before"))), F.lit(0)).alias("group_activity"),
        F.max(frequency).alias("group_frequency"),
        F.coalesce(F.avg(F.abs(micros_to_days(F.col("_gap")) / frequency - F.lit(1.0))), F.lit(1.0)).alias("group_stability_index"),
        F.bool_or(priced).alias("_known"),
    )
    return found.where("_known")


def _figures_by_day(tables: Tables, parts: DataFrame) -> DataFrame:
    """As ``_figures_by_customer``, with each customer's rows spread over tasks by day."""
    h, s = priced_history(parts), pair_line_stats(tables, parts)
    base = s.withColumn("group_frequency", group_frequency(s)).join(pair_history_stats(h), PAIR)
    return base.join(_activity(tables, False, h, s), PAIR).join(group_stability(tables, history=h, stats=s), PAIR)


def groups(
    tables: Tables,
    *,
    margin: str = "all",
    days: int | None = None,
    n: int | None = None,
    as_of: dt.datetime | None = None,
    parts: DataFrame | None = None,
    with_offer_inputs: bool = False,
    busy_rows: int = BUSY_ROWS,
) -> DataFrame:
    """Groups mart: affinity, churn, stability, margin and discount measures
    for every pair present both in the periods and in the priced history.

    ``margin`` chooses how ``group_margin`` is taken: ``"all"`` (whole
    history), ``"last_days"`` (since ``days`` before the analysis date; pairs
    without a recent priced purchase are dropped) or ``"last_n"`` (each
    pair's latest ``n`` history rows).  ``with_offer_inputs`` keeps the exact
    depth and gross-margin columns that the offer jobs need.  ``parts`` are
    the ``receipt_groups``, best stored.  Customers with more than
    ``busy_rows`` of them, such as a till's house card, are spread over tasks.
    """
    parts = parts if parts is not None else receipt_groups(tables)
    instant_us = epoch_micros(ntz_literal(analysis_instant_value(tables, as_of)))
    # At most one customer for every busy_rows rows comes back.
    owners = parts.where(F.col("customer_id").isNotNull()).groupBy("customer_id").count()
    busy = [r["customer_id"] for r in owners.where(F.col("count") > busy_rows).collect()]
    columns = [*PAIR, *OFFER_INPUT_COLUMNS, "min_rate_exact", "paid_sum", "group_margin", "last_priced_purchase",
               "group_frequency", "group_activity", "group_stability_index"]
    figures = _figures_by_customer(parts.where(~F.col("customer_id").isin(busy)) if busy else parts).select(*columns)
    if busy:
        figures = figures.unionByName(_figures_by_day(tables, parts.where(F.col("customer_id").isin(busy))).select(*columns))
    mart = (
        figures.withColumn(
            "group_affinity_index",
            F.try_divide(F.col("group_purchase").cast("double"), F.col("group_activity").cast("double")),
        )
        .withColumn("group_churn_rate", _churn_column(instant_us))
        .withColumn(
            "group_discount_share",
            F.col("discounted_lines").cast("double") / F.col("group_purchase").cast("double"),
        )
        .withColumn("group_minimum_discount", F.when(F.col("min_rate_exact") != 0, F.col("min_rate_exact").cast("double")))
        .withColumn("group_average_discount", F.try_divide(F.col("paid_sum").cast("double"), F.col("gross_sum").cast("double")))
    )
    if margin == "last_days":
        if days is None:
            raise ValueError("margin='last_days' needs days")
        recent = group_margin_last_days(tables, days, as_of=as_of, history=priced_history(parts))
        mart = mart.drop("group_margin").join(recent, PAIR, "inner")
    elif margin == "last_n":
        if n is None:
            raise ValueError("margin='last_n' needs n")
        latest = group_margin_last_n(tables, n, history=priced_history(parts))
        mart = mart.drop("group_margin").join(latest, PAIR, "inner")
    elif margin != "all":
        raise ValueError(f"unknown margin method {margin!r}")
    extra = OFFER_INPUT_COLUMNS if with_offer_inputs else []
    return mart.select(*GROUP_COLUMNS, *extra)
