"""Group customers by what they buy, so that campaigns can address each group's taste."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.sources.store import TableStore

#: Starts of the search, of which the best result counts.
STARTS = 5


def buying_profiles(history: DataFrame) -> DataFrame:
    """Per customer the share of their receipts that hold each product group:
    ``customer_id`` and ``profile``, in order of group id.

    There is a number for each group that occurs in the purchase history; the
    catalogue of groups is small, so their ids may come to the driver.
    """
    known = history.where("customer_id is not null")
    groups = sorted(r[0] for r in history.where("group_id is not null").select("group_id").distinct().collect())
    receipts = known.groupBy("customer_id").agg(F.count_distinct("transaction_id").alias("receipts"))
    held = known.where("group_id is not null").groupBy("customer_id", "group_id").agg(F.count_distinct("transaction_id").alias("n"))
    shares = held.groupBy("customer_id").agg(F.map_from_entries(F.collect_list(F.struct("group_id", "n"))).alias("held"))
    one = F.array(*(F.coalesce(F.col("held")[F.lit(g).cast("long")] / F.col("receipts"), F.lit(0.0)) for g in groups)).cast("array<double>")
    return receipts.join(shares, "customer_id", "left").select("customer_id", one.alias("profile"))


def customer_clusters(history: DataFrame, staging: TableStore, *, k: int = 8, starts: int = STARTS) -> DataFrame:
    """``customer_id`` and ``cluster`` (1 to ``k``), so that profiles lie close to the mean of their cluster.

    Every customer weighs the same.  With at most ``k`` different profiles each
    is a cluster.  ``staging`` also keeps ``clusters``: each one's size and mean profile.
    """
    if k < 1:
        raise ValueError("k must be a positive integer")
    staging.commit("profiles", {"data": buying_profiles(history)})
    profiles = staging.read("profiles")
    different = profiles.select("profile").distinct().limit(k + 1)
    if different.count() <= k:
        numbered = different.withColumn("cluster", F.row_number().over(Window.orderBy("profile")))
        found = profiles.join(F.broadcast(numbered), "profile")
    else:
        points = profiles.withColumn("features", array_to_vector("profile"))
        models = [KMeans(k=k, seed=seed, maxIter=40).fit(points) for seed in range(starts)]
        best = min(models, key=lambda m: m.summary.trainingCost)
        found = best.transform(points).withColumn("cluster", F.col("prediction") + 1)
    staging.commit("members", {"data": found.select("customer_id", F.col("cluster").cast("int").alias("cluster"), "profile")})
    members = staging.read("members")
    means = members.select("cluster", F.posexplode("profile").alias("at", "share")).groupBy("cluster", "at").agg(F.avg("share").alias("share"))
    means = means.groupBy("cluster").agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "share"))), lambda x: x["share"]).alias("mean_profile"))
    staging.commit("clusters", {"data": members.groupBy("cluster").agg(F.count("*").alias("customers")).join(means, "cluster", "left")})
    return members.select("customer_id", "cluster")
