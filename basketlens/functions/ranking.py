"""Distributed ranking helpers.

``CUME_DIST() OVER (ORDER BY v)`` over a whole population is an unpartitioned
window: Spark would move every row into one task.  ``cumulative_count``
computes the same numbers - for each row, how many rows have a value less
than or equal to its own, nulls counting as largest - with work spread over
the cluster:

1. collapse the rows to one row per distinct value with its multiplicity
   (map-side combined, so a value shared by a third of the rows is one row);
2. cut the value range into ordered buckets at approximate quantiles (the
   cut points only affect balance, never the answer: equal values always
   share a bucket and bucket order follows value order);
3. take a running total inside each bucket and add the total of all earlier
   buckets, which comes from a table with one row per bucket;
4. join the counts back to the rows on the value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_rank_bucket"
_MULT = "_rank_mult"
_CUM = "_rank_cum"


def _bucket_expr(value: Column, cuts: list[float], lo: int = 0, hi: int | None = None) -> Column:
    """Index of the bucket holding ``value``: the number of cut points <= value.

    Built as a balanced tree of comparisons, so it stays a plain Catalyst
    expression (whole-stage codegen) of depth log2(len(cuts)).
    """
    if hi is None:
        hi = len(cuts)
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(value < F.lit(cuts[mid]), _bucket_expr(value, cuts, lo, mid)).otherwise(
        _bucket_expr(value, cuts, mid + 1, hi)
    )


def cumulative_count(
    df: DataFrame,
    value: str,
    *,
    cum_col: str = "cum",
    total_col: str = "population",
    by: tuple[str, ...] = (),
    buckets: int | None = None,
    relative_error: float = 0.001,
) -> DataFrame:
    """Add ``cum_col`` (rows with value <= this row's, nulls largest, ties
    sharing the highest rank) and ``total_col`` (all rows) to ``df``.

    With ``by``, rows that share its columns (never null) are a population of
    their own, and all populations are ranked in the same pass.

    ``value`` must be an orderable column whose cast to double is monotone
    (numbers, decimals).  Equal values, including nulls, get equal counts.
    """
    spark = df.sparkSession
    if buckets is None:
        buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)

    distinct = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias(_MULT))

    as_double = F.col(value).cast("double")
    cuts: list[float] = []
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        raw = distinct.select(as_double.alias("_v")).where(F.col("_v").isNotNull()) \
            .approxQuantile("_v", probs, relative_error)
        cuts = sorted(set(raw))
    # Nulls rank last: they get a bucket after every real one.
    bucket = F.when(F.col(value).isNull(), F.lit(len(cuts) + 1)).otherwise(_bucket_expr(as_double, cuts))
    keyed = distinct.withColumn(_BUCKET, bucket)

    # One row per bucket: size, offset of all earlier buckets and grand total.
    # Its length is bounded by the number of buckets (for each population), so broadcasting it is safe.
    per_bucket = keyed.groupBy(*by, _BUCKET).agg(F.sum(_MULT).alias("_size"))
    population = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(1))
    ordered = population.orderBy(_BUCKET)
    offsets = per_bucket.select(
        *by,
        _BUCKET,
        F.coalesce(
            F.sum("_size").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.sum("_size").over(population).alias(total_col),
    )

    within = Window.partitionBy(*by, _BUCKET).orderBy(F.col(value).asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = (
        keyed.withColumn(_CUM, F.sum(_MULT).over(within))
        .join(F.broadcast(offsets), [*by, _BUCKET])
        .select(
            *(F.col(c).alias(f"_rank_{c}") for c in by),
            F.col(value).alias("_rank_value"),
            (F.col(_CUM) + F.col("_offset")).alias(cum_col),
            F.col(total_col),
        )
    )
    same = df[value].eqNullSafe(ranked["_rank_value"])
    for c in by:
        same = same & (df[c] == ranked[f"_rank_{c}"])
    return df.join(ranked, same, "inner").drop("_rank_value", *(f"_rank_{c}" for c in by))
