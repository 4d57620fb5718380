"""Day-split running totals and gap sums equal brute-force answers."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from basketlens.functions.sequences import gap_summary, windowed_totals
from basketlens.functions.time import MICROS_PER_DAY


def test_windowed_totals_brute_force(spark):
    rnd = random.Random(7)
    events = [(rnd.randint(1, 3), rnd.randint(0, 5 * MICROS_PER_DAY) // 3600_000_000 * 3600_000_000, rnd.randint(1, 3))
              for _ in range(300)]
    windows = []
    for k in (1, 2, 3, 4):
        for g in range(6):
            a, b = sorted(rnd.choice(events)[1] for _ in range(2))
            windows.append((k, g, a, b))
    windows.append((1, 99, None, None))
    ev = spark.createDataFrame(events, "k long, t long, w long")
    wi = spark.createDataFrame(windows, "k long, g long, lo long, hi long")
    got = {(r.k, r.g): r.total for r in windowed_totals(ev, wi, ["k"], ["g"]).collect()}
    for k, g, lo, hi in windows:
        want = 0 if lo is None else sum(w for kk, t, w in events if kk == k and lo <= t <= hi)
        assert got[(k, g)] == want


def test_gap_summary_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(1, 2), rnd.randint(0, 4 * MICROS_PER_DAY)) for _ in range(200)]
    rows += [(1, rows[0][1])]  # an equal time gives a zero gap
    df = spark.createDataFrame(rows, "k long, t long")
    got = {r.k: (r.gaps, r.gap_sum) for r in gap_summary(df, ["k"], lambda g: g.cast("double")).collect()}
    for k in (1, 2):
        ts = sorted(t for kk, t in rows if kk == k)
        gaps = [b - a for a, b in zip(ts, ts[1:])]
        assert got[k][0] == len(gaps)
        assert abs(got[k][1] - sum(gaps)) < 1e-3
