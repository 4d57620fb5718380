"""Per-key running counts and consecutive gaps without one-task hot keys.

A window partitioned only by customer puts all of a customer's rows in one
task; a house card used on a sizeable share of all receipts would then be
sorted by a single task.  Both helpers here split each key's rows by
calendar day: the heavy work (sorting, running sums, lags) runs per
(key, day), and only one small row per (key, day) is combined per key,
at most one row per day of the data's time span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.time import MICROS_PER_DAY


def _day(t: Column) -> Column:
    return F.floor(t / F.lit(MICROS_PER_DAY)).cast("long")


def windowed_totals(
    events: DataFrame,
    windows: DataFrame,
    key: list[str],
    window_id: list[str],
    *,
    t: str = "t",
    weight: str = "w",
    lo: str = "lo",
    hi: str = "hi",
    out: str = "total",
) -> DataFrame:
    """For each window row, the sum of ``weight`` over events of the same key
    with ``lo <= t <= hi``; 0 when none (or when a bound is null).

    ``events`` holds (key, t, weight) with ``t`` in epoch microseconds;
    ``windows`` holds (key, window_id, lo, hi) and is unique on window_id.
    The bounds are merged into the event stream as zero-weight rows, so the
    answer for a bound is a running total: the totals of all earlier days of
    its key plus the running total within its own day.  The plan is one
    straight pipeline (no branch is computed twice).
    """
    ev = events.where(F.col(t).isNotNull()).select(
        *key, *[F.lit(None).cast(windows.schema[c].dataType).alias(c) for c in window_id],
        F.col(t).alias("_t"), F.col(weight).cast("long").alias("_w"), F.lit(0).alias("_kind"),
    )
    lows = windows.where(F.col(lo).isNotNull() & F.col(hi).isNotNull()).select(
        *key, *window_id, F.col(lo).alias("_t"), F.lit(0).cast("long").alias("_w"), F.lit(1).alias("_kind"),
    )
    highs = windows.where(F.col(lo).isNotNull() & F.col(hi).isNotNull()).select(
        *key, *window_id, F.col(hi).alias("_t"), F.lit(0).cast("long").alias("_w"), F.lit(2).alias("_kind"),
    )
    merged = ev.unionByName(lows).unionByName(highs).withColumn("_day", _day(F.col("_t")))

    # Within each (key, day): running totals up to and before each row, the
    # day's total, and one representative row per day that carries it.
    in_day = Window.partitionBy(*key, "_day").orderBy("_t")
    whole_day = Window.partitionBy(*key, "_day")
    staged = (
        merged.withColumn("_le", F.sum("_w").over(in_day.rangeBetween(Window.unboundedPreceding, 0)))
        .withColumn("_lt", F.coalesce(F.sum("_w").over(in_day.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("_day_total", F.sum("_w").over(whole_day))
        .withColumn("_first_of_day", F.row_number().over(in_day.orderBy("_t", "_kind")) == 1)
        .where((F.col("_kind") != 0) | F.col("_first_of_day"))
    )
    # Only bound rows and one row per day remain, so a key holds at most
    # (bounds + days of the time span) rows here however hot it is: the
    # totals of earlier days come from one small window per key.
    earlier_days = Window.partitionBy(*key).orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    bounds = staged.withColumn(
        "_before",
        F.coalesce(F.sum(F.when(F.col("_first_of_day"), F.col("_day_total"))).over(earlier_days), F.lit(0)),
    ).where(F.col("_kind") != 0)
    counted = bounds.groupBy(*key, *window_id).agg(
        (
            F.sum(F.when(F.col("_kind") == 2, F.col("_before") + F.col("_le")).otherwise(0))
            - F.sum(F.when(F.col("_kind") == 1, F.col("_before") + F.col("_lt")).otherwise(0))
        ).alias(out)
    )
    return (
        windows.join(counted, [*key, *window_id], "left")
        .withColumn(out, F.coalesce(F.col(out), F.lit(0)).cast("long"))
    )


def gap_summary(
    rows: DataFrame,
    key: list[str],
    gap_term,
    *,
    t: str = "t",
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Per key: the number of gaps between consecutive times and the sum of
    ``gap_term(gap_us)`` over them (rows with equal times give zero gaps, so
    their order does not matter).

    ``gap_term`` maps a gap column (microseconds) to the summed term; it may
    refer to the ``carry`` columns, which must be constant per key.
    """
    r = rows.where(F.col(t).isNotNull()).withColumn("_day", _day(F.col(t)))
    # Without this the partitioning by key, left from a join, would do for the
    # window, and one task would sort all days of a very busy key.
    r = r.repartition(*key, "_day")
    in_day = Window.partitionBy(*key, "_day").orderBy(t)
    with_gap = r.withColumn("_gap", F.col(t) - F.lag(t).over(in_day))
    per_day = with_gap.groupBy(*key, *carry, "_day").agg(
        F.sum(F.when(F.col("_gap").isNotNull(), gap_term(F.col("_gap")))).alias("_s"),
        F.count("_gap").alias("_n"),
        F.min(t).alias("_first"),
        F.max(t).alias("_last"),
    )
    # The gap into each day from the last row of the previous non-empty day.
    days = Window.partitionBy(*key).orderBy("_day")
    crossing = per_day.withColumn("_cross", F.col("_first") - F.lag("_last").over(days))
    return crossing.groupBy(*key, *carry).agg(
        (
            F.coalesce(F.sum("_s"), F.lit(0.0))
            + F.coalesce(F.sum(F.when(F.col("_cross").isNotNull(), gap_term(F.col("_cross")))), F.lit(0.0))
        ).alias("gap_sum"),
        (F.sum("_n") + F.count("_cross")).alias("gaps"),
    )
