"""The distributed cumulative count equals a plain CUME_DIST-style window,
with ties, nulls and a value shared by many rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from basketlens.functions.ranking import cumulative_count


def _plain(df, value):
    w = Window.orderBy(F.col(value).asc_nulls_last()).rangeBetween(Window.unboundedPreceding, 0)
    return df.withColumn("cum", F.count(F.lit(1)).over(w)).withColumn(
        "population", F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))
    )


def test_matches_plain_window(spark):
    rows = [(i, Decimal(v) if v is not None else None) for i, v in enumerate(
        ["1.5", "1.5", "2", None, "0", "-3", "2", None, "7.25", "1.5"] + ["4"] * 30
    )]
    df = spark.createDataFrame(rows, "id long, v decimal(10,2)")
    got = {r.id: (r.cum, r.population) for r in cumulative_count(df, "v", buckets=4).collect()}
    want = {r.id: (r.cum, r.population) for r in _plain(df, "v").collect()}
    assert got == want


def test_single_bucket_and_all_nulls(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id long, v double")
    got = sorted((r.id, r.cum, r.population) for r in cumulative_count(df, "v", buckets=1).collect())
    assert got == [(1, 2, 2), (2, 2, 2)]
