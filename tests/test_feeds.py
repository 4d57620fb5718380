"""Typing and loading of the tills' feeds on rows built here.

The feed rows below are made up for the test: padded ids, both time
formats, impossible dates, junk money, a decimal comma, repeated positions.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from basketlens.sources.feeds import conform_check_feed, conform_receipt_feed, load_check_feed, load_receipt_feed
from basketlens.tables import FEED_SCHEMAS, SCHEMAS

T0 = dt.datetime(2024, 7, 2, 8, 0)


def _receipt_feed(spark, rows):
    return spark.createDataFrame([("f1", i, T0, *r) for i, r in enumerate(rows)], FEED_SCHEMAS["receipt_feed"])


def test_conform_receipt_feed(spark):
    feed = _receipt_feed(spark, [
        (" 101 ", "5", "12.345", "03.02.2024 7:05:09", "1"),
        ("102", "", "10", "2024.02.03 17:05", " 2 "),
        ("103", "5", "1,5", "03.02.2024 7:05:09", "1"),
        ("104", "5", "1.00", "31.02.2024 7:05:09", "1"),
        ("", "5", "1.00", "03.02.2024 7:05:09", "1"),
        ("106", "5", "abc", "junk", "1"),
    ])
    typed = conform_receipt_feed(feed)
    rows = {r.transaction_id: r for r in typed.rows.collect()}
    assert set(rows) == {101, 102}
    assert rows[101].transaction_summ == Decimal("12.35")
    assert rows[101].transaction_datetime == dt.datetime(2024, 2, 3, 7, 5, 9)
    assert rows[102].customer_card_id is None and rows[102].transaction_store_id == 2
    assert rows[102].transaction_datetime == dt.datetime(2024, 2, 3, 17, 5)
    failed = {r.feed_line: r.column_name for r in typed.quarantine.collect()}
    assert failed == {2: "transaction_summ", 3: "transaction_datetime", 4: "transaction_id", 5: "transaction_summ"}


def test_conform_check_feed_scale_and_repeats(spark):
    rows = [
        ("f", 1, T0, "7", "11", "0.5", "10.005", "9", "1"),
        ("f", 1, T0, "7", "11", "0.5", "10.005", "9", "1"),
        ("f", 2, T0, "7", "11", "0.12345678901", "1", "1", "0"),
        ("f", 3, T0, "7", " ", "-2", "1", "", None),
    ]
    typed = conform_check_feed(spark.createDataFrame(rows, FEED_SCHEMAS["check_feed"]))
    got = {r.feed_line: r for r in typed.rows.collect()}
    assert set(got) == {1, 3}
    assert got[1].sku_summ == Decimal("10.01") and got[1].sku_amount == Decimal("0.5")
    assert got[3].sku_id is None and got[3].sku_amount == Decimal("-2") and got[3].sku_summ_paid is None
    assert [r.column_name for r in typed.quarantine.collect()] == ["sku_amount"]


def test_load_is_idempotent(spark):
    receipts = spark.createDataFrame([(1, 5, Decimal("1.00"), T0, 1)], SCHEMAS["receipts"])
    feed = _receipt_feed(spark, [
        ("1", "5", "2", "03.02.2024 7:05:09", "1"),
        ("2", "5", "2", "03.02.2024 7:05:09", "1"),
        ("3", "5", "2", "03.02.2024 7:05:09", "1"),
        ("3", "5", "4", "03.02.2024 7:05:10", "1"),
    ])
    first = load_receipt_feed(receipts, feed)
    assert sorted(r.transaction_id for r in first.table.collect()) == [1, 2]
    again = load_receipt_feed(first.table, feed)
    assert sorted(r.transaction_id for r in again.table.collect()) == [1, 2]

    checks = spark.createDataFrame([], SCHEMAS["checks"])
    lines = spark.createDataFrame(
        [("g", 1, T0, "2", "9", "1", "1", "1", "0"), ("g", 2, T0, "77", "9", "1", "1", "1", "0")],
        FEED_SCHEMAS["check_feed"],
    )
    loaded = load_check_feed(checks, first.table, lines)
    assert [r.transaction_id for r in loaded.table.collect()] == [2]
    assert [r.reason for r in loaded.quarantine.collect()] == ["orphan"]
    rerun = load_check_feed(loaded.table, first.table, lines, loaded.appended_positions)
    assert rerun.table.count() == 1


def test_feed_positions_are_loaded_or_quarantined(spark, small):
    from pyspark.sql import functions as F

    from basketlens import jobs, read_tables

    t = read_tables(spark, small)
    positions = t.receipt_feed.select("feed_file", "feed_line").distinct().count()
    loaded = jobs.load_receipt_feed(spark, small).count() - t.receipts.count()
    quarantined = jobs.receipt_feed_quarantine(spark, small)
    assert quarantined.select("feed_file", "feed_line").distinct().count() == quarantined.count()
    assert loaded + quarantined.count() == positions
    assert quarantined.where(F.col("column_name").isNull()).count() == 0


def test_times_and_ids_must_fit_exactly(spark):
    """Made-up texts just beside the accepted forms."""
    from pyspark.sql import functions as F

    from basketlens.sources.text import parse_id, parse_till_time

    rows = spark.createDataFrame([("2\n", "01.02.2024 10:10:60"), ("-2", "01.02.2024 10:10:59\n"), ("2", "01.02.2024 10:10:59")], "id string, time string")
    found = rows.select(parse_id(F.col("id"))[1], parse_till_time(F.col("time"))[1]).collect()
    assert [tuple(r) for r in found] == [(False, False), (False, False), (True, True)]


def test_second_load_changes_nothing(spark, small, tmp_path):
    from basketlens import read_tables
    from basketlens.plans.materialize import load_feeds
    from basketlens.sources.store import TableStore

    store = TableStore(spark, str(tmp_path / "store"))
    tables = read_tables(spark, small)
    sizes = []
    for _ in range(2):
        loaded = load_feeds(tables, store)
        sizes.append([loaded.receipts.count(), loaded.checks.count(), store.read("receipts", "quarantine").count(), store.read("checks", "quarantine").count()])
    assert sizes[0] == sizes[1]
    assert store.read("receipts").count() == 0
