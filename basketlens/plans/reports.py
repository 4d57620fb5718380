"""Reports and campaign tables over the marts and offers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.marts import Marts
from basketlens.tables import Tables


def segment_summary(customers: DataFrame) -> DataFrame:
    """Size and mean check, frequency and churn rate of each segment number
    (unknown segments form their own row)."""
    return customers.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("customer_average_check").alias("mean_average_check"),
        F.avg("customer_frequency").alias("mean_frequency"),
        F.avg("customer_churn_rate").alias("mean_churn_rate"),
    )


def primary_store_summary(customers: DataFrame) -> DataFrame:
    """Per primary store: customers served, how many churn highly, mean check."""
    return customers.groupBy("customer_primary_store").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("customer_churn_rate_segment") == "High").cast("long").alias("high_churn_customers"),
        F.avg("customer_average_check").alias("mean_average_check"),
    )


def group_overview(groups: DataFrame, sku_group: DataFrame) -> DataFrame:
    """Per product group: buyers, mean affinity and churn, total margin and
    buyers never discounted."""
    per_group = groups.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("group_affinity_index").alias("mean_affinity"),
        F.avg("group_churn_rate").alias("mean_churn_rate"),
        F.sum("group_margin").cast("decimal(38,12)").alias("total_margin"),
        F.count_if(F.col("group_minimum_discount").isNull()).cast("long").alias("never_discounted_pairs"),
    )
    # sku_group is a fixed catalogue of product groups: safe to broadcast.
    names = F.broadcast(sku_group.select("group_id", "group_name").dropDuplicates(["group_id"]))
    return per_group.join(names, "group_id", "left").select(
        "group_id", "group_name", "pairs", "mean_affinity", "mean_churn_rate", "total_margin", "never_discounted_pairs"
    )


CAMPAIGN_COLUMNS = [
    "customer_id", "offer_kind", "group_name", "sku_name", "offer_discount_depth", "required_check_measure",
    "start_date", "end_date", "required_transaction_count", "customer_segment", "customer_primary_store",
]


def offer_campaign(
    marts: Marts, average_check: DataFrame, visit_frequency: DataFrame, cross_sell: DataFrame
) -> DataFrame:
    """All offers of the three kinds in one table, with the customer's
    segment and primary store; repeated cross-sell rows stay repeated."""
    null_s = F.lit(None).cast("string")
    null_ts = F.lit(None).cast("timestamp_ntz")
    avg_rows = average_check.select(
        "customer_id", F.lit("average_check").alias("offer_kind"), "group_name", null_s.alias("sku_name"),
        "offer_discount_depth", "required_check_measure", null_ts.alias("start_date"), null_ts.alias("end_date"),
        F.lit(None).cast("long").alias("required_transaction_count"),
    )
    visit_rows = visit_frequency.select(
        "customer_id", F.lit("visit_frequency").alias("offer_kind"), "group_name", null_s.alias("sku_name"),
        "offer_discount_depth", F.lit(None).cast("double").alias("required_check_measure"),
        "start_date", "end_date", "required_transaction_count",
    )
    cross_rows = cross_sell.select(
        "customer_id", F.lit("cross_sell").alias("offer_kind"), null_s.alias("group_name"), "sku_name",
        "offer_discount_depth", F.lit(None).cast("double").alias("required_check_measure"),
        null_ts.alias("start_date"), null_ts.alias("end_date"), F.lit(None).cast("long").alias("required_transaction_count"),
    )
    offers = avg_rows.unionByName(visit_rows).unionByName(cross_rows)
    profile = marts.customers.select("customer_id", "customer_segment", "customer_primary_store")
    return offers.join(profile, "customer_id", "left").select(*CAMPAIGN_COLUMNS)


def offer_mailing_list(tables: Tables, average_check: DataFrame) -> DataFrame:
    """Average-check offers with the customer's name and contacts as stored;
    all four are null for a customer missing from personal_information."""
    people = tables.personal_information.select(
        "customer_id", "customer_name", "customer_surname", "customer_primary_email", "customer_primary_phone"
    )
    return average_check.join(people, "customer_id", "left").select(
        "customer_id", "customer_name", "customer_surname", "customer_primary_email", "customer_primary_phone",
        "required_check_measure", "group_name", "offer_discount_depth",
    )
