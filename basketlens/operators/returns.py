"""Forecast who buys again soon, learned from how customers behaved before.

For some earlier dates it is known who came back within the same number of
days.  What customers looked like on those dates, and whether they returned,
trains a logistic regression, which then judges how they look today.  All
dates are aggregated in one pass over the receipts, per card first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.time import epoch_micros, micros_to_days, ntz_literal
from basketlens.sources.store import TableStore
from basketlens.tables import Tables

#: Earlier dates to learn from, each one period before the next.
EARLIER = 4
FEATURES = ["idle", "visits", "recent", "lately", "tenure", "interval", "overdue", "single"]


def behaviour(tables: Tables, dates: list[dt.datetime], days: int) -> DataFrame:
    """Each owner's receipts before each of the dates, where there are any.

    ``at`` is the date's index; ``total``, ``recent`` and ``lately`` count all
    receipts before it, those of the last ``days`` and of four times as many;
    ``first`` and ``last`` are times; ``after`` counts the ``days`` from it on.
    """
    ts, span = F.col("transaction_datetime"), dt.timedelta(days=days)
    per_card, per_owner = [], []
    for i, date in enumerate(dates):
        past = ts < ntz_literal(date)
        for name, rows in (
            ("total", past),
            ("recent", past & (ts >= ntz_literal(date - span))),
            ("lately", past & (ts >= ntz_literal(date - 4 * span))),
            ("after", (ts >= ntz_literal(date)) & (ts < ntz_literal(date + span))),
        ):
            per_card.append(F.count_if(rows).alias(f"{name}{i}"))
            per_owner.append(F.sum(f"{name}{i}").alias(name))
        per_card += [F.min(F.when(past, ts)).alias(f"first{i}"), F.max(F.when(past, ts)).alias(f"last{i}")]
        per_owner += [F.min(f"first{i}").alias("first"), F.max(f"last{i}").alias("last")]
    size = len(per_owner) // len(dates)
    cards = tables.receipts.groupBy("customer_card_id").agg(*per_card)
    owned = cards.join(tables.cards.where("customer_id is not null"), "customer_card_id")
    names = ["total", "recent", "lately", "after", "first", "last"]
    wide = owned.groupBy("customer_id").agg(*(c.alias(f"{names[k % size]}_{k // size}") for k, c in enumerate(per_owner)))
    states = F.array(*(F.struct(F.lit(i).alias("at"), *(F.col(f"{x}_{i}").alias(x) for x in names)) for i in range(len(dates))))
    return wide.select("customer_id", F.explode(states).alias("x")).select("customer_id", "x.*").where("total > 0")


def _with_features(states: DataFrame, dates: list[dt.datetime]) -> DataFrame:
    """Logarithms of counts and days, which make the chance close to linear in them."""
    moment = F.element_at(F.array(*(epoch_micros(ntz_literal(d)) for d in dates)), F.col("at") + 1)
    idle = micros_to_days(moment - epoch_micros("last"))
    span = micros_to_days(epoch_micros("last") - epoch_micros("first"))
    interval = F.when(F.col("total") > 1, span / (F.col("total") - 1)).otherwise(F.lit(0.0))
    return states.withColumn("inactive_days", idle).withColumns({
        "idle": F.log1p("inactive_days"),
        "visits": F.log1p("total"),
        "recent": F.log1p("recent"),
        "lately": F.log1p("lately"),
        "tenure": F.log1p(span),
        "interval": F.log1p(interval),
        "overdue": F.log1p(F.col("inactive_days") / (interval + 1)),
        "single": (F.col("total") == 1).cast("double"),
    })


def return_forecast(tables: Tables, staging: TableStore, *, cut: dt.datetime, days: int = 90, earlier: int = EARLIER) -> DataFrame:
    """Per owner with a receipt before ``cut``: days since the last one, whether
    they returned within ``days``, and the probability forecast for that.

    The forecast uses only receipts before ``cut``.  ``returned`` looks at
    later ones and is there to judge it.  Without any customer in the earlier
    periods every probability is one half.
    """
    if days < 1 or earlier < 1:
        raise ValueError("days and earlier must be positive integers")
    dates = [cut - dt.timedelta(days=days * k) for k in range(earlier + 1)]
    staging.commit("behaviour", {"data": _with_features(behaviour(tables, dates, days), dates)})
    states = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(staging.read("behaviour"))
    now = states.where("at = 0")
    known = states.where("at > 0").select("features", (F.col("after") > 0).cast("double").alias("label"))
    if known.isEmpty():
        chance = F.lit(0.5)
    else:
        # A model just fitted holds the session, which Spark cannot send to tasks once it has observed metrics; a stored one does not.
        LogisticRegression(regParam=1e-4, maxIter=50).fit(known).save(f"{staging.root}/model")
        now = LogisticRegressionModel.load(f"{staging.root}/model").transform(now)
        chance = vector_to_array("probability")[1]
    return now.select("customer_id", "inactive_days", (F.col("after") > 0).alias("returned"), chance.alias("return_probability"))
