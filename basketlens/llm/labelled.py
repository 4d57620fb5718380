"""Bounded samples of labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PER_CLASS = 8192


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column | None = None, *, id: str = "doc_id", text: str = "text", per_class: int = PER_CLASS) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``per_class`` documents of each class.

    The choice goes by a hash of the id, so it is the same in every run.
    ``usable`` is a condition on the columns of ``labels``.  Rows whose label
    is neither 0 nor 1 are left out.
    """
    rows = labels.where(F.col(label).isin(0, 1) & F.col(id).isNotNull())
    rows = rows.where(usable) if usable is not None else rows
    rows = rows.select(F.col(id).alias("__id"), F.col(label).cast("int").alias("label")).distinct()
    chosen = [rows.where(F.col("label") == k).orderBy(F.xxhash64("__id"), "__id").limit(per_class) for k in (0, 1)]
    # At most twice per_class short rows, so every task can have them all.
    return docs.select(F.col(id).alias("__id"), F.col(text).alias("text")).join(F.broadcast(chosen[0].union(chosen[1])), "__id").select("text", "label")
