"""Connected components of a graph that is only known as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.sources.scratch import checkpoint_root


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Of nodes 0..n-1 joined by the links a-b: the smallest node each can reach."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        # Hook the roots themselves, so that whole trees move at once.
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while not np.array_equal(jumped := new[new], new):
            new = jumped
        if np.array_equal(new, root):
            return root
        root = new


def _settled(links: DataFrame) -> tuple[DataFrame, tuple]:
    links = links.where("a > b").distinct().checkpoint()
    return links, tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node that has a link.

    ``links`` has two columns of type long, in any order and with any
    repeats; a link of a node to itself and null ends are ignored.  Returns
    ``node`` and ``component``, one row for each node that links to another
    one; an empty table gives an empty result.

    Alternates two steps until nothing changes: every node's larger
    neighbours, then its smaller ones, are hung under the smallest of all.
    Each halves the distances roughly, and neither gathers a node's
    neighbours in one place: the minimum is aggregated before the shuffle and
    joined back, where Spark can split the rows of a node with very many links.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns
    links, mark = _settled(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(F.col(a).isNotNull() & F.col(b).isNotNull()))
    while mark[0]:
        # Larger neighbours v of u go under the smallest of u and its neighbours.
        least = links.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
        hung = links.join(least, F.col("b") == F.col("u"), "left").select("a", F.coalesce("m", "b").alias("b"))
        # Smaller neighbours v of u, and u, go under the smallest of them.
        hung = hung.distinct()
        least = hung.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
        both = hung.join(least, F.col("a") == F.col("u"))
        new, new_mark = _settled(both.select(F.explode(F.array(F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x")).select("x.*"))
        if new_mark == mark:
            break
        links, mark = new, new_mark
    # Every link now joins a node to its component's smallest, which has no smaller neighbour.
    return links.toDF("node", "component").union(links.select("b", "b").distinct())
