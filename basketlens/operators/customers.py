"""Customer segmentation and primary store.

Customers are card owners with at least one receipt; all of a customer's
cards are pooled.  Receipts are first reduced per card (sums, counts, first
and last time - all combinable map-side), and only those per-card rows are
joined to ``cards``: the join then moves one row per card instead of one per
receipt, and a hot card (a till's house card) collapses to a single row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.ranking import cumulative_count
from basketlens.functions.time import MICROS_PER_DAY, epoch_micros, micros_to_days, ntz_literal
from basketlens.operators.base import analysis_instant_value
from basketlens.tables import Tables


def customer_activity(tables: Tables) -> DataFrame:
    """Per owner (a null owner included): receipt count, exact sum and count of
    totals, and first and last receipt time in epoch microseconds."""
    per_card = tables.receipts.groupBy("customer_card_id").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.sum("transaction_summ").alias("summ_total"),
        F.count("transaction_summ").alias("summ_count"),
        F.min("transaction_datetime").alias("first_ts"),
        F.max("transaction_datetime").alias("last_ts"),
    )
    return (
        per_card.join(tables.cards, "customer_card_id", "inner")
        .groupBy("customer_id")
        .agg(
            F.sum("receipts").alias("receipts"),
            F.sum("summ_total").alias("summ_total"),
            F.sum("summ_count").alias("summ_count"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
        .withColumn("first_us", epoch_micros("first_ts"))
        .withColumn("last_us", epoch_micros("last_ts"))
        .withColumn("span_us", F.col("last_us") - F.col("first_us"))
    )


def _exact_average(activity: DataFrame) -> DataFrame:
    # decimal(22,2) / decimal(20,0) is decimal(38,18): exact enough to order
    # every pair of distinct averages of realistic receipt counts.
    return activity.withColumn(
        "avg_exact",
        F.try_divide(F.col("summ_total").cast("decimal(22,2)"), F.col("summ_count").cast("decimal(20,0)")),
    )


def _exact_frequency(activity: DataFrame) -> DataFrame:
    return activity.withColumn(
        "freq_exact",
        F.try_divide(F.col("span_us").cast("decimal(20,0)"), F.col("receipts").cast("decimal(20,0)")),
    )


def _check_label(cum, n):
    return (
        F.when(F.lit(10) * cum >= F.lit(9) * n, "High")
        .when(F.lit(100) * cum <= F.lit(67) * n, "Low")
        .otherwise("Medium")
    )


def _frequency_label(cum, n):
    return (
        F.when(F.lit(10) * cum <= n, "Often")
        .when(F.lit(100) * cum >= F.lit(67) * n, "Rarely")
        .otherwise("Occasionally")
    )


def check_segment(tables: Tables, activity: DataFrame | None = None) -> DataFrame:
    """Mean receipt total per customer and its High / Medium / Low segment.

    The segment comes from the customer's cumulative share among all owners
    (ties share the highest rank, unknown averages rank last); the ownerless
    cards form one more member of the population but are not output.
    """
    act = _exact_average(activity if activity is not None else customer_activity(tables))
    ranked = cumulative_count(act.select("customer_id", "avg_exact"), "avg_exact")
    return ranked.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        F.col("avg_exact").cast("double").alias("customer_average_check"),
        _check_label(F.col("cum"), F.col("population")).alias("customer_average_check_segment"),
    )


def frequency_segment(tables: Tables, activity: DataFrame | None = None) -> DataFrame:
    """Days per visit (span of receipts / number of receipts) and its
    Often / Occasionally / Rarely segment, ranked like ``check_segment``."""
    act = _exact_frequency(activity if activity is not None else customer_activity(tables))
    ranked = cumulative_count(act.select("customer_id", "freq_exact"), "freq_exact")
    return ranked.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        (F.col("freq_exact").cast("double") / F.lit(float(MICROS_PER_DAY))).alias("customer_frequency"),
        _frequency_label(F.col("cum"), F.col("population")).alias("customer_frequency_segment"),
    )


def churn_segment(
    tables: Tables, activity: DataFrame | None = None, as_of: dt.datetime | None = None
) -> DataFrame:
    """Days since the last receipt, that period over the visit frequency, and
    the Low (<= 2) / Medium (<= 5) / High churn segment.

    A customer whose frequency is 0 (one receipt, or all at one instant) or
    unknown has no rate and no segment.
    """
    act = activity if activity is not None else customer_activity(tables)
    idle_us, rate, segment = _churn(epoch_micros(ntz_literal(analysis_instant_value(tables, as_of))))
    return act.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        micros_to_days(idle_us).alias("customer_inactive_period"),
        rate.alias("customer_churn_rate"),
        segment.alias("customer_churn_rate_segment"),
    )


def _churn(instant_us: Column) -> tuple[Column, Column, Column]:
    """Idle microseconds at an instant, the churn rate and its segment, from the columns of ``customer_activity``."""
    idle_us = instant_us - F.col("last_us")
    # rate = idle / (span / receipts) = idle * receipts / span, compared exactly
    numer = idle_us.cast("decimal(38,0)") * F.col("receipts").cast("decimal(38,0)")
    span = F.col("span_us").cast("decimal(38,0)")
    has_rate = (F.col("span_us") > 0) & F.col("last_us").isNotNull()
    rate = F.when(has_rate, idle_us.cast("double") * F.col("receipts").cast("double") / F.col("span_us").cast("double"))
    segment = (
        F.when(~has_rate, F.lit(None).cast("string"))
        .when(numer <= F.lit(2) * span, "Low")
        .when(numer <= F.lit(5) * span, "Medium")
        .otherwise("High")
    )
    return idle_us, rate, segment


def _segment_number(check: Column, frequency: Column, churn: Column) -> Column:
    check_w = F.when(check == "High", 18).when(check == "Medium", 9).otherwise(0)
    freq_w = F.when(frequency == "Often", 6).when(frequency == "Occasionally", 3).otherwise(0)
    churn_w = F.when(churn == "High", 2).when(churn == "Medium", 1).when(churn == "Low", 0)
    return (F.lit(1) + check_w + freq_w + churn_w).cast("int")


def customer_segment(
    tables: Tables, as_of: dt.datetime | None = None, activity: DataFrame | None = None
) -> DataFrame:
    """Check, frequency and churn segments combined into a number from 1 to 27:
    1 + check (Low 0, Medium 9, High 18) + frequency (Rarely 0, Occasionally 3,
    Often 6) + churn (Low 0, Medium 1, High 2); null without a churn segment."""
    act = activity if activity is not None else customer_activity(tables)
    merged = (
        check_segment(tables, act)
        .join(frequency_segment(tables, act), "customer_id")
        .join(churn_segment(tables, act, as_of), "customer_id")
    )
    return merged.select(
        "customer_id",
        "customer_average_check",
        "customer_average_check_segment",
        "customer_frequency",
        "customer_frequency_segment",
        "customer_inactive_period",
        "customer_churn_rate",
        "customer_churn_rate_segment",
        _segment_number(
            F.col("customer_average_check_segment"), F.col("customer_frequency_segment"), F.col("customer_churn_rate_segment")
        ).alias("customer_segment"),
    )


def activity_at(tables: Tables, dates: list[dt.date]) -> DataFrame:
    """``customer_activity`` as of the midnight of each of the rising ``dates``, in one pass.

    ``at`` is the date's index.  Receipts are reduced to one row per card and
    interval between dates before each interval is added to all later dates.
    Receipts without a time count nowhere.
    """
    ts = F.col("transaction_datetime")
    interval = sum((ts >= ntz_literal(d)).cast("int") for d in dates)
    per_card = tables.receipts.where(ts < ntz_literal(dates[-1])).groupBy("customer_card_id", interval.alias("interval")).agg(
        F.count("*").alias("receipts"), F.sum("transaction_summ").alias("summ_total"), F.count("transaction_summ").alias("summ_count"),
        F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"),
    )

    def pooled(rows: DataFrame, at: str) -> DataFrame:
        return rows.groupBy("customer_id", at).agg(
            *(F.sum(c).alias(c) for c in ("receipts", "summ_total", "summ_count")), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
        )

    per_owner = pooled(per_card.join(tables.cards, "customer_card_id"), "interval")
    later = per_owner.withColumn("at", F.explode(F.sequence("interval", F.lit(len(dates) - 1))))
    found = pooled(later, "at").withColumns({"first_us": epoch_micros("first_ts"), "last_us": epoch_micros("last_ts")})
    return found.withColumn("span_us", F.col("last_us") - F.col("first_us"))


def segments_at(activity: DataFrame, dates: list[dt.date]) -> DataFrame:
    """The segment number of each customer at each date of ``activity_at``, ranked among the customers of that date."""
    ranked = _exact_frequency(_exact_average(activity))
    ranked = cumulative_count(ranked, "avg_exact", by=("at",), cum_col="check_rank")
    ranked = cumulative_count(ranked, "freq_exact", by=("at",), cum_col="freq_rank", total_col="owners")
    instant = F.element_at(F.array(*(epoch_micros(ntz_literal(d)) for d in dates)), F.col("at") + 1)
    n = F.col("owners")
    number = _segment_number(_check_label(F.col("check_rank"), n), _frequency_label(F.col("freq_rank"), n), _churn(instant)[2])
    return ranked.where("customer_id is not null").select("customer_id", "at", number.alias("segment"))


def segment_migration(activity: DataFrame, dates: list[dt.date]) -> DataFrame:
    """How many customers went from one segment to another between neighbouring dates.

    ``activity`` comes from ``activity_at``, stored.  ``segment_before`` is 0
    for customers with no receipt before ``from_date``; an unknown segment is a
    value of its own.
    """
    found = segments_at(activity, dates)
    # A row at each date is the end of one step and the start of the next.
    start = F.struct((F.col("at") + 1).alias("step"), F.lit(True).alias("starts"), "segment")
    end = F.struct(F.col("at").alias("step"), F.lit(False).alias("starts"), "segment")
    steps = found.select("customer_id", F.explode(F.array(start, end)).alias("x")).select("customer_id", "x.*").where(F.col("step").between(1, len(dates) - 1))
    moves = steps.groupBy("customer_id", "step").agg(
        F.coalesce(F.bool_or("starts"), F.lit(False)).alias("known"),
        F.max(F.when(F.col("starts"), F.col("segment"))).alias("before"),
        F.max(F.when(~F.col("starts"), F.col("segment"))).alias("segment_after"),
    )
    days = F.array(*(F.lit(d) for d in dates))
    return moves.groupBy(
        F.element_at(days, F.col("step")).alias("from_date"),
        F.element_at(days, F.col("step") + 1).alias("to_date"),
        F.when(F.col("known"), F.col("before")).otherwise(F.lit(0)).alias("segment_before"),
        "segment_after",
    ).agg(F.count("*").alias("customers"))


def _latest_first():
    return [F.col("transaction_datetime").desc_nulls_first(), F.col("transaction_id").desc()]


def latest_receipts(tables: Tables, n: int) -> DataFrame:
    """Each owner's latest ``n`` receipts (time descending, unknown times first,
    then higher transaction id).

    The top-n is taken per card first and again per owner.  Both use
    ``row_number() <= n``, which Spark plans as a partial group limit before
    the shuffle, so a hot card ships at most n rows per map task.
    """
    rec = tables.receipts.select(
        "transaction_id", "customer_card_id", "transaction_summ",
        "transaction_datetime", "transaction_store_id",
    )
    per_card = Window.partitionBy("customer_card_id").orderBy(*_latest_first())
    top_card = rec.withColumn("_rn", F.row_number().over(per_card)).where(F.col("_rn") <= n).drop("_rn")
    owned = top_card.join(tables.cards, "customer_card_id", "inner")
    per_owner = Window.partitionBy("customer_id").orderBy(*_latest_first())
    return owned.withColumn("_rn", F.row_number().over(per_owner)).where(F.col("_rn") <= n).drop("_rn")


def recent_store(tables: Tables) -> DataFrame:
    """The store of a customer's latest three receipts (or all, if fewer) when
    they share one store, else 0.  A null store is one value equal only to
    null; three null stores give a null recent store."""
    top = latest_receipts(tables, 3).where(F.col("customer_id").isNotNull())
    agg = top.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("k"),
        F.count("transaction_store_id").alias("k_known"),
        F.min("transaction_store_id").alias("lo"),
        F.max("transaction_store_id").alias("hi"),
    )
    store = (
        F.when(F.col("k_known") == 0, F.lit(None).cast("long"))
        .when((F.col("k_known") == F.col("k")) & (F.col("lo") == F.col("hi")), F.col("lo"))
        .otherwise(F.lit(0).cast("long"))
    )
    return agg.select("customer_id", store.alias("recent_store"))


def most_visited_store(tables: Tables) -> DataFrame:
    """The store with the largest share of a customer's receipts; ties go to
    the store visited last, then to the smallest store id (null last)."""
    per_card_store = tables.receipts.groupBy("customer_card_id", "transaction_store_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.max("transaction_datetime").alias("last_visit"),
    )
    per_store = (
        per_card_store.join(tables.cards, "customer_card_id", "inner")
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "transaction_store_id")
        .agg(F.sum("visits").alias("visits"), F.max("last_visit").alias("last_visit"))
    )
    # max over (visits, last visit, -store): struct ordering puts nulls first,
    # so an unknown last visit loses and a null store loses to any real one.
    best = per_store.groupBy("customer_id").agg(
        F.sum("visits").alias("total"),
        F.max(
            F.struct(
                F.col("visits"),
                F.col("last_visit"),
                (-F.col("transaction_store_id")).alias("neg_store"),
                F.col("transaction_store_id").alias("store"),
            )
        ).alias("best"),
    )
    return best.select(
        "customer_id",
        F.col("best.store").alias("most_visited_store"),
        (F.col("best.visits") / F.col("total")).cast("double").alias("store_share"),
    )


def primary_store(tables: Tables) -> DataFrame:
    """The recent store unless it is 0, else the most visited store."""
    joined = recent_store(tables).join(most_visited_store(tables), "customer_id", "inner")
    store = F.when(F.col("recent_store") == 0, F.col("most_visited_store")).otherwise(F.col("recent_store"))
    return joined.select("customer_id", store.alias("customer_primary_store"))


CUSTOMER_COLUMNS = [
    "customer_id",
    "customer_average_check",
    "customer_average_check_segment",
    "customer_frequency",
    "customer_frequency_segment",
    "customer_inactive_period",
    "customer_churn_rate",
    "customer_churn_rate_segment",
    "customer_segment",
    "customer_primary_store",
]


def customers(
    tables: Tables, as_of: dt.datetime | None = None, activity: DataFrame | None = None
) -> DataFrame:
    """Customer mart: segments, segment number and primary store per customer."""
    return customer_segment(tables, as_of, activity).join(primary_store(tables), "customer_id", "inner").select(
        *CUSTOMER_COLUMNS
    )



def _rank_cut(values: DataFrame, value: str, shares: tuple[float, ...], relative_error: float) -> list:
    """For each rank share c, the value at which an owner's share
    (owners with value <= v) / N reaches c, estimated by one distributed
    quantile sketch over the known values; unknown values rank last.

    Returns, per share, ``None`` when no known value reaches it (c x N is
    more than the known values), ``True`` when every known value lies at or
    below it, or the estimated cut value.
    """
    counts = values.agg(F.count(F.lit(1)).alias("n"), F.count(value).alias("known")).first()
    n, known = counts["n"], counts["known"]
    probs, slots = [], []
    for c in shares:
        if known == 0 or c * n > known:
            slots.append(None)
        else:
            slots.append(len(probs))
            probs.append(c * n / known)
    qs = values.select(F.col(value).cast("double").alias("_v")).approxQuantile("_v", probs, relative_error) if probs else []
    return [None if slot is None else qs[slot] for slot in slots]


def _within_share(values: DataFrame, value: str, cut: float | None, share: float) -> Column:
    """Whether a row's value lies in the lowest ``share`` of all rows.

    Rows that tie with the cut value share the highest rank among them, so
    they are in only if all of them fit.
    """
    if cut is None:
        return F.lit(True)
    v = F.col(value).cast("double")
    rows = values.agg(F.count(F.lit(1)).alias("n"), F.count_if(v <= F.lit(cut)).alias("below")).first()
    return v <= F.lit(cut) if rows["below"] <= share * rows["n"] else v < F.lit(cut)


def approx_check_segment(tables: Tables, relative_error: float = 0.001, activity: DataFrame | None = None) -> DataFrame:
    """``check_segment`` with the rank cut points estimated by a quantile
    sketch instead of ranking the whole population, for very large customer
    bases.  The label rule is monotone in the average, so equal averages
    share a label; labels can differ from the exact ones only for customers
    whose rank share lies within about ``relative_error`` of a cut."""
    act = _exact_average(activity if activity is not None else customer_activity(tables))
    high_cut, low_cut = _rank_cut(act, "avg_exact", (0.9, 0.67), relative_error)
    v = F.col("avg_exact").cast("double")
    label = F.when(F.col("avg_exact").isNull(), F.lit("High"))
    if high_cut is not None:
        label = label.when(v >= F.lit(high_cut), "High")
    label = label.when(_within_share(act, "avg_exact", low_cut, 0.67), "Low").otherwise("Medium")
    return act.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        F.col("avg_exact").cast("double").alias("customer_average_check"),
        label.alias("customer_average_check_segment"),
    )


def approx_frequency_segment(
    tables: Tables, relative_error: float = 0.001, activity: DataFrame | None = None
) -> DataFrame:
    """``frequency_segment`` with the rank cut points estimated by a quantile
    sketch, as ``approx_check_segment`` does."""
    act = _exact_frequency(activity if activity is not None else customer_activity(tables))
    often_cut, rarely_cut = _rank_cut(act, "freq_exact", (0.1, 0.67), relative_error)
    v = F.col("freq_exact").cast("double")
    label = F.when(F.col("freq_exact").isNull(), F.lit("Rarely"))
    label = label.when(_within_share(act, "freq_exact", often_cut, 0.1), "Often")
    if rarely_cut is not None:
        label = label.when(v >= F.lit(rarely_cut), "Rarely")
    label = label.otherwise("Occasionally")
    return act.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        (F.col("freq_exact").cast("double") / F.lit(float(MICROS_PER_DAY))).alias("customer_frequency"),
        label.alias("customer_frequency_segment"),
    )
