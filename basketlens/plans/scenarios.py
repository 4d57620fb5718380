"""Compare campaign settings before anything is sent."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.marts import Marts
from basketlens.operators.offers import average_check_offers, cross_sell_offers, visit_frequency_offers


@dataclass(frozen=True)
class Scenario:
    """One set of campaign limits; shares are percentages."""

    name: str
    max_churn: float
    max_discount_share: float
    margin_share: float


def campaign_scenarios(marts: Marts, target: DataFrame, scenarios: list[Scenario], *, visits: tuple[dt.datetime, dt.datetime, int], cross_sell: dict) -> DataFrame:
    """Per scenario and kind of offer: customers reached, offers made and their mean discount depth.

    All scenarios read the same stored ``marts`` and the same ``target``
    checks.  ``visits`` gives the period and the visits to add, ``cross_sell``
    the settings of cross-selling that no scenario changes.  There is a row for
    each kind also when it makes no offer; a scenario's rows do not depend on the others.
    """
    if len({s.name for s in scenarios}) < len(scenarios):
        raise ValueError("scenarios need different names")
    offers = []
    for s in scenarios:
        limits = (s.max_churn, s.max_discount_share, s.margin_share)
        kinds = {
            "average_check": average_check_offers(marts.tables, max_churn=limits[0], max_discount_share=limits[1], margin_share=limits[2], marts=marts, target=target),
            "visit_frequency": visit_frequency_offers(marts.tables, *visits, *limits, corrected=True, marts=marts),
            "cross_sell": cross_sell_offers(marts.tables, **cross_sell, max_churn=s.max_churn, margin_share=s.margin_share, marts=marts),
        }
        offers += [
            rows.agg(
                F.lit(s.name).alias("scenario"), F.lit(kind).alias("offer_kind"), F.count_distinct("customer_id").alias("customers"),
                F.count("*").alias("offers"), F.avg(F.col("offer_discount_depth").cast("double")).alias("mean_discount_depth"),
            )
            for kind, rows in kinds.items()
        ]
    if not offers:
        return marts.tables.spark.createDataFrame([], "scenario string, offer_kind string, customers long, offers long, mean_discount_depth double")
    return reduce(DataFrame.unionByName, offers)
