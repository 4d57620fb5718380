"""Recommend SKUs a customer has never bought, learned from what all customers buy.

The model is a table: for each SKU, how likely a customer who bought it also
bought each other SKU, for its closest neighbours.  A customer's score for a
SKU is the sum of these chances over everything they bought.  Chances are whole
millionths, so sums do not depend on the order in which tasks add them.

Scores are never rows: a customer who bought 50 SKUs would have 5,000 to add
up.  Customers meet their store's range instead, some thousands at a time, and
only the best SKUs leave the task.  The table of chances goes to every task; it
grows with the catalogue (16 bytes a neighbour), not with customers or sales.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.time import ntz_literal
from basketlens.operators.baskets import pair_counts
from basketlens.operators.customers import primary_store
from basketlens.sources.store import TableStore
from basketlens.tables import Tables

#: Neighbours kept for each SKU.  Popular SKUs are among them nearly always, so new customers get those.
NEIGHBOURS = 100
UNIT = 1_000_000
#: Customers of one store that are scored by one call.
STORE_PART = 10_000
#: Scores, and added chances, that a task holds at a time.
HELD_SCORES = 2_000_000


def purchases(tables: Tables) -> DataFrame:
    """What each owner has bought: ``customer_id``, ``sku_id`` and the number of ``receipts`` with it."""
    owned = tables.receipts.join(tables.cards.where("customer_id is not null"), "customer_card_id").select("transaction_id", "customer_id")
    held = tables.checks.where("sku_id is not null").select("transaction_id", "sku_id").distinct()
    return held.join(owned, "transaction_id").groupBy("customer_id", "sku_id").agg(F.count("*").alias("receipts"))


def sku_neighbours(bought: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """For each SKU those most often bought by the same customers: ``sku_id``, ``candidate`` and ``chance`` in millionths."""
    buyers = bought.groupBy("sku_id").agg(F.count("*").alias("buyers"))
    pairs = pair_counts(bought, "customer_id", "sku_id")
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("first").alias("sku_id"), F.col("second").alias("candidate"), "together"),
        F.struct(F.col("second").alias("sku_id"), F.col("first").alias("candidate"), "together"),
    )).alias("x")).select("x.*")
    best = Window.partitionBy("sku_id").orderBy(F.desc("together"), "candidate")
    closest = both.withColumn("_rn", F.row_number().over(best)).where(F.col("_rn") <= neighbours)
    return closest.join(buyers, "sku_id").select("sku_id", "candidate", F.floor(F.col("together") * UNIT / F.col("buyers")).cast("long").alias("chance"))


def _table_of_chances(closest: DataFrame) -> tuple[np.ndarray, ...]:
    """The rows of ``sku_neighbours`` by SKU: all SKUs, where each one's neighbours begin (with the end), these and their chances."""
    rows = closest.toArrow()
    sku, candidate, chance = (rows[c].to_numpy() for c in ("sku_id", "candidate", "chance"))
    order = np.argsort(sku, kind="stable")
    skus, first = np.unique(sku[order], return_index=True)
    return skus, np.append(first, len(sku)), candidate[order], chance[order]


def _places(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where ``values`` holds each wanted one, or -1."""
    if not len(values):
        return np.full(len(wanted), -1)
    order = np.argsort(values)
    at = order[np.minimum(np.searchsorted(values, wanted, sorter=order), len(values) - 1)]
    return np.where(values[at] == wanted, at, -1)


def _best_of_range(chances: tuple[np.ndarray, ...], n: int, held: int = HELD_SCORES) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Picks the best ``n`` of a store's range for some of its customers, with at most about ``held`` scores at a time."""

    def pick(customers: pa.Table, range_: pa.Table) -> pa.Table:
        skus, first, candidates, chance = chances
        sold = range_["sku_id"].to_numpy()[np.argsort(range_["place"].to_numpy())]
        width, ids = len(sold), customers["customer_id"].to_numpy()
        bought = customers["skus"].combine_chunks()
        sizes = bought.value_lengths().to_numpy()
        bought, ends = bought.flatten().to_numpy(), np.cumsum(sizes)
        column, source, own = _places(sold, candidates), _places(skus, bought), _places(sold, bought)
        found = []
        step = max(1, held // max(width, 1))
        for low in range(0, len(ids) if width else 0, step):
            rows = len(ids[low:low + step])
            items = slice(ends[low] - sizes[low], ends[low + rows - 1])
            row = np.repeat(np.arange(rows), sizes[low:low + rows])
            scores = np.zeros(rows * width, np.int64)
            known = np.flatnonzero(source[items] >= 0)
            at, owner = source[items][known], row[known]
            count = first[at + 1] - first[at]
            for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(np.cumsum(count) // held)) + 1):
                many = count[part]
                entry = np.repeat(first[at[part]] - (np.cumsum(many) - many), many) + np.arange(many.sum())
                cell = np.repeat(owner[part], many) * width + column[entry]
                offered = column[entry] >= 0
                # Sums of whole numbers below 2**53 are exact.
                scores += np.bincount(cell[offered], chance[entry[offered]], len(scores)).astype(np.int64)
            # Equal scores are in the order of the range.
            keys = scores.reshape(rows, width) * width + np.arange(width)[::-1]
            taken = own[items] >= 0
            keys[row[taken], own[items][taken]] = -1
            best = np.argpartition(-keys, min(n, width) - 1, axis=1)[:, :n]
            best = np.take_along_axis(best, np.argsort(-np.take_along_axis(keys, best, 1), axis=1), 1)
            customer, position = np.nonzero(np.take_along_axis(keys, best, 1) >= 0)
            found.append((ids[low + customer], position.astype(np.int32) + 1, sold[best[customer, position]]))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] or [np.array([], t) for t in ("i8", "i4", "i8")]
        return pa.table(dict(zip(("customer_id", "position", "sku_id"), columns, strict=True)))

    return pick


def sku_recommendations(tables: Tables, staging: TableStore, *, cut: dt.datetime, n: int = 10, neighbours: int = NEIGHBOURS) -> DataFrame:
    """The ``n`` SKUs each customer is most likely to want among those their primary store sells.

    Only receipts before ``cut`` count.  ``position`` runs from 1 to ``n``, or
    to the number of SKUs the store sells that the customer never bought.
    Equal scores are in order of popularity, then of SKU id.  A store's range
    fills the places of customers with too few scored SKUs, most popular first.
    """
    if n < 1:
        raise ValueError("n must be a positive integer")
    past = tables.with_tables(receipts=tables.receipts.where(F.col("transaction_datetime") < ntz_literal(cut)))
    staging.commit("purchases", {"data": purchases(past)})
    bought = staging.read("purchases")
    staging.commit("neighbours", {"data": sku_neighbours(bought, neighbours)})

    popular = bought.groupBy("sku_id").agg(F.sum("receipts").alias("sold"))
    range_ = tables.stores.select(F.col("transaction_store_id").alias("store"), "sku_id").distinct()
    range_ = range_.join(tables.product_grid.select("sku_id").distinct(), "sku_id").join(popular, "sku_id", "left")
    by_sales = Window.partitionBy("store").orderBy(F.desc_nulls_last("sold"), "sku_id")
    range_ = range_.withColumn("place", F.row_number().over(by_sales)).drop("sold")

    baskets = bought.groupBy("customer_id").agg(F.collect_list("sku_id").alias("skus"))
    customers = primary_store(past).where("customer_primary_store is not null").join(baskets, "customer_id", "left").select(
        "customer_id", F.col("customer_primary_store").alias("store"), F.coalesce("skus", F.array().cast("array<long>")).alias("skus")
    )
    staging.commit("customers", {"data": customers})
    customers = staging.read("customers")
    # A store with many customers is scored in parts, each with the whole range.
    parts = customers.groupBy("store").agg(F.ceil(F.count("*") / STORE_PART).cast("int").alias("parts"))
    customers = customers.join(parts, "store").withColumn("part", F.pmod(F.xxhash64("customer_id"), "parts").cast("int")).drop("parts")
    range_ = range_.join(parts, "store").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")

    chances = _table_of_chances(staging.read("neighbours"))
    met = customers.groupBy("store", "part").cogroup(range_.groupBy("store", "part"))
    return met.applyInArrow(_best_of_range(chances, n), "customer_id long, position int, sku_id long")
