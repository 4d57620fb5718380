"""Shared inputs of the marts: the analysis instant, owned receipts and lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.tables import Tables

#: Rows that one task joins, sorts or sums up, in some hundred MB of memory.
TASK_ROWS = 500_000


def analysis_instant(tables: Tables) -> DataFrame:
    """One row: the earliest non-null ``analysis_formation``.

    The table may hold several instants (repeated or later ones); every job
    measures inactivity and look-back windows from the earliest.
    """
    return tables.analysis_date.agg(F.min("analysis_formation").alias("analysis_formation"))


def analysis_instant_value(tables: Tables, as_of: dt.datetime | None = None) -> dt.datetime:
    """The analysis instant as a Python value; ``as_of`` overrides the table.

    A single scalar comes back to the driver, so jobs can use it as a literal.
    """
    if as_of is not None:
        return as_of
    if "analysis_instant" not in tables.scalars:
        value = analysis_instant(tables).first()[0]
        if value is None:
            raise ValueError("analysis_date holds no instant")
        tables.scalars["analysis_instant"] = value
    return tables.scalars["analysis_instant"]


def owned_receipts(tables: Tables) -> DataFrame:
    """Receipts joined (inner) to cards: the owner ``customer_id`` may be null."""
    return tables.receipts.join(tables.cards, "customer_card_id", "inner")


def tasks_for(df: DataFrame, rows: int) -> int | None:
    """Into how many tasks to shuffle so many rows of ``df``; None leaves it to Spark.

    Spark deals by compressed size, and rows that compress well fill a task's
    memory then.  It uses all cores, though, which is enough for fewer rows.
    """
    tasks = -(-rows // TASK_ROWS)
    if tasks <= df.sparkSession.sparkContext.defaultParallelism:
        return None
    return max(tasks, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def lines(tables: Tables) -> DataFrame:
    """Receipt lines with their receipt, owner and product group, not priced.

    Receipts are joined to cards before the lines, so that the far larger
    ``checks`` is shuffled once, by receipt, and never by card.
    """
    grid = tables.product_grid.select("sku_id", "group_id")
    checks = tables.checks
    if "lines" not in tables.scalars:
        tables.scalars["lines"] = checks.count()
    tasks = tasks_for(checks, tables.scalars["lines"])
    if tasks:
        checks = checks.repartition(tasks, "transaction_id")
    return (
        checks.join(owned_receipts(tables), "transaction_id", "inner")
        .join(grid, "sku_id", "inner")
    )
