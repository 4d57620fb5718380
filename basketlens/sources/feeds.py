"""Receipts and receipt lines sent by the tills as delimited text.

The feeds arrive after the main load.  ``conform_*`` types the text and
splits off rows that cannot be typed (the quarantine names the first failing
column); ``load_*`` decides which typed rows may be appended to the base
tables.  Loading is idempotent by construction: a receipt already present is
a key conflict and never loaded again, and a line is keyed by its feed
position, so loading the same feed twice adds nothing the second time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.sources.text import blank_to_null, first_failure, parse_decimal, parse_id, parse_till_time
from basketlens.tables import SCHEMAS

FEED_KEY = ["feed_file", "feed_line"]
RECEIPT_COLUMNS = [f.name for f in SCHEMAS["receipts"].fields]
CHECK_COLUMNS = [f.name for f in SCHEMAS["checks"].fields]


@dataclass(frozen=True)
class Conformed:
    """The feed's rows with typed columns; ``column_name`` is the first that cannot be typed, or null."""

    typed: DataFrame

    @property
    def rows(self) -> DataFrame:
        return self.typed.where(F.col("column_name").isNull()).drop("column_name")

    @property
    def quarantine(self) -> DataFrame:
        """feed_file, feed_line, loaded_at, reason and column_name of the others."""
        return self.typed.where(F.col("column_name").isNotNull()).select(*FEED_KEY, "loaded_at", F.lit("unparseable").alias("reason"), "column_name")


def _distinct_positions(feed: DataFrame) -> DataFrame:
    # Rows sharing a feed position are copies of one another, so any one stands for all.
    return feed.dropDuplicates(FEED_KEY)


def _conformed(df: DataFrame, values: dict, checks: list) -> Conformed:
    return Conformed(df.select(*FEED_KEY, "loaded_at", *[v.alias(k) for k, v in values.items()], first_failure(checks).alias("column_name")))


def conform_receipt_feed(feed: DataFrame) -> Conformed:
    """Type the receipt headers of the feed, one row per feed position."""
    raw = _distinct_positions(feed)
    t = {c: blank_to_null(F.col(c)) for c in RECEIPT_COLUMNS}
    tid, tid_ok = parse_id(t["transaction_id"])
    card, card_ok = parse_id(t["customer_card_id"])
    summ, summ_ok = parse_decimal(t["transaction_summ"], "decimal(12,2)")
    ts, ts_ok = parse_till_time(t["transaction_datetime"])
    store, store_ok = parse_id(t["transaction_store_id"])
    checks = [
        ("transaction_id", tid_ok & tid.isNotNull()),
        ("customer_card_id", card_ok),
        ("transaction_summ", summ_ok),
        ("transaction_datetime", ts_ok),
        ("transaction_store_id", store_ok),
    ]
    values = {
        "transaction_id": tid, "customer_card_id": card, "transaction_summ": summ,
        "transaction_datetime": ts, "transaction_store_id": store,
    }
    return _conformed(raw, values, checks)


def conform_check_feed(feed: DataFrame) -> Conformed:
    """Type the receipt lines of the feed, one row per feed position."""
    raw = _distinct_positions(feed)
    t = {c: blank_to_null(F.col(c)) for c in CHECK_COLUMNS}
    tid, tid_ok = parse_id(t["transaction_id"])
    sku, sku_ok = parse_id(t["sku_id"])
    amount, amount_ok = parse_decimal(t["sku_amount"], "decimal(20,10)", max_scale=10)
    summ, summ_ok = parse_decimal(t["sku_summ"], "decimal(12,2)")
    paid, paid_ok = parse_decimal(t["sku_summ_paid"], "decimal(12,2)")
    disc, disc_ok = parse_decimal(t["sku_discount"], "decimal(12,2)")
    checks = [
        ("transaction_id", tid_ok & tid.isNotNull()),
        ("sku_id", sku_ok),
        ("sku_amount", amount_ok),
        ("sku_summ", summ_ok),
        ("sku_summ_paid", paid_ok),
        ("sku_discount", disc_ok),
    ]
    values = {
        "transaction_id": tid, "sku_id": sku, "sku_amount": amount, "sku_summ": summ,
        "sku_summ_paid": paid, "sku_discount": disc,
    }
    return _conformed(raw, values, checks)


def known_ids(table: DataFrame, rows: DataFrame) -> DataFrame:
    """The transaction ids of ``rows`` already present in ``table``, flagged
    ``_known``.

    Written as a semi-join of the large table against the feed's ids, so
    adaptive execution can broadcast the (usually much smaller) feed side
    after measuring it, instead of shuffling every id of the table.
    """
    ids = rows.select("transaction_id").distinct()
    return (
        table.select("transaction_id")
        .join(ids, "transaction_id", "left_semi")
        .distinct()
        .withColumn("_known", F.lit(True))
    )


@dataclass(frozen=True)
class Loaded:
    """What a load does with each feed row.

    ``feed`` holds the typed rows with the ``reason`` why a row is not loaded
    (null for those that are) and the ``column_name`` at fault.  Store it and
    ``replace`` it by the stored table before writing several of the parts, so
    that its joins run once.
    """

    base: DataFrame
    feed: DataFrame

    @property
    def appended(self) -> DataFrame:
        return self.feed.where(F.col("reason").isNull()).select(*self.base.columns)

    @property
    def table(self) -> DataFrame:
        """The enlarged table."""
        return self.base.unionByName(self.appended)

    @property
    def appended_positions(self) -> DataFrame:
        return self.feed.where(F.col("reason").isNull()).select(*FEED_KEY)

    @property
    def quarantine(self) -> DataFrame:
        return self.feed.where(F.col("reason").isNotNull()).select(*FEED_KEY, "loaded_at", "reason", "column_name")


def judged(rows: DataFrame, fault: Column, reason: str, columns: list[str]) -> DataFrame:
    """``rows`` with the reason why each is not loaded: it cannot be typed, or ``fault`` holds for its transaction id."""
    unparseable = F.col("column_name").isNotNull()
    return rows.select(
        *FEED_KEY, "loaded_at", *columns,
        F.when(unparseable, "unparseable").when(fault, reason).alias("reason"),
        F.when(unparseable, F.col("column_name")).when(fault, "transaction_id").alias("column_name"),
    )


def _not_loaded(feed: DataFrame, loaded_positions: DataFrame | None) -> DataFrame:
    return feed if loaded_positions is None else feed.join(loaded_positions.select(*FEED_KEY), FEED_KEY, "left_anti")


def load_receipt_feed(receipts: DataFrame, feed: DataFrame, loaded_positions: DataFrame | None = None) -> Loaded:
    """New receipts of the feed appended to ``receipts``.

    Feed positions loaded by earlier runs (``loaded_positions``) are passed
    over, so loading a feed again adds nothing and reports no new conflicts.

    A typed row is a key conflict, and is not loaded, when its transaction id
    is already in ``receipts`` or sits on more than one feed position.
    """
    conformed = conform_receipt_feed(_not_loaded(feed, loaded_positions))
    per_id = conformed.rows.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_positions"))
    rows = conformed.typed.join(per_id, "transaction_id", "left").join(known_ids(receipts, conformed.rows), "transaction_id", "left")
    conflict = (F.col("_positions") > 1) | F.col("_known").isNotNull()
    return Loaded(receipts.select(*RECEIPT_COLUMNS), judged(rows, conflict, "key_conflict", RECEIPT_COLUMNS))


def judged_lines(conformed: Conformed, receipts: DataFrame) -> DataFrame:
    """Typed lines with the reason why each is not loaded; one whose receipt is unknown is an orphan."""
    rows = conformed.typed.join(known_ids(receipts, conformed.rows), "transaction_id", "left")
    return judged(rows, F.col("_known").isNull(), "orphan", CHECK_COLUMNS)


def load_check_feed(
    checks: DataFrame,
    enlarged_receipts: DataFrame,
    feed: DataFrame,
    loaded_positions: DataFrame | None = None,
) -> Loaded:
    """Feed lines appended to ``checks`` when their receipt exists in the
    (already enlarged) receipts; other typed lines are orphans.

    Lines have no key of their own, so the feed positions loaded by earlier
    runs (``loaded_positions``: feed_file, feed_line) are skipped; store the
    ``appended_positions`` of this run together with the enlarged table.
    """
    conformed = conform_check_feed(_not_loaded(feed, loaded_positions))
    return Loaded(checks.select(*CHECK_COLUMNS), judged_lines(conformed, enlarged_receipts))
