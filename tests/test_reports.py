"""What campaign tables, mailing lists, line quarantines and refreshed marts hold."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from types import SimpleNamespace

from basketlens import jobs, read_tables
from basketlens.operators.history import purchase_history
from basketlens.plans import reports
from basketlens.plans.materialize import load_feeds, read_marts, refresh_marts_after_load
from basketlens.sources.store import TableStore
from basketlens.tables import SCHEMAS

START, END = dt.datetime(2024, 7, 1), dt.datetime(2024, 7, 31)


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _average_check(spark):
    return spark.createDataFrame([(1, 120.5, "tea", 10.0), (9, 80.0, None, 5.0)], "customer_id long, required_check_measure double, group_name string, offer_discount_depth double")


def test_campaign_keeps_every_offer_of_each_kind(spark):
    visits = spark.createDataFrame([(1, START, END, 4, "milk", 15.0)], "customer_id long, start_date timestamp_ntz, end_date timestamp_ntz, required_transaction_count long, group_name string, offer_discount_depth double")
    cross = spark.createDataFrame([(1, "green tea", 5.0), (1, "green tea", 5.0)], "customer_id long, sku_name string, offer_discount_depth double")
    customers = spark.createDataFrame([(1, 14, 3), (2, 1, 1)], "customer_id long, customer_segment int, customer_primary_store long")
    found = reports.offer_campaign(SimpleNamespace(customers=customers), _average_check(spark), visits, cross)
    assert found.columns == reports.CAMPAIGN_COLUMNS
    assert _bag(found) == {
        (1, "average_check", "tea", None, 10.0, 120.5, None, None, None, 14, 3): 1,
        (9, "average_check", None, None, 5.0, 80.0, None, None, None, None, None): 1,
        (1, "visit_frequency", "milk", None, 15.0, None, START, END, 4, 14, 3): 1,
        (1, "cross_sell", None, "green tea", 5.0, None, None, None, None, 14, 3): 2,
    }


def test_mailing_list_keeps_customers_without_contacts(spark):
    """The person is made up for the test."""
    people = spark.createDataFrame([(1, "Ada", None, "ada@example.com", None), (2, "Bo", "B", None, None)], SCHEMAS["personal_information"])
    found = reports.offer_mailing_list(SimpleNamespace(personal_information=people), _average_check(spark))
    assert _bag(found) == {
        (1, "Ada", None, "ada@example.com", None, 120.5, "tea", 10.0): 1,
        (9, None, None, None, None, 80.0, None, 5.0): 1,
    }


def test_lines_are_loaded_or_quarantined(spark, small):
    t = read_tables(spark, small)
    refused = jobs.check_feed_quarantine(spark, small).collect()
    positions = {(r.feed_file, r.feed_line): r.transaction_id for r in t.check_feed.collect()}
    known = {r.transaction_id for r in jobs.load_receipt_feed(spark, small).select("transaction_id").collect()}
    assert len({(r.feed_file, r.feed_line) for r in refused}) == len(refused)
    assert jobs.load_check_feed(spark, small).count() - t.checks.count() == len(positions) - len(refused)
    orphans = [r for r in refused if r.reason == "orphan"]
    assert orphans and {r.reason for r in refused} <= {"orphan", "unparseable"}
    assert all(r.column_name == "transaction_id" and int(positions[r.feed_file, r.feed_line]) not in known for r in orphans)


def test_refreshed_marts_hold_the_loaded_lines(spark, small, tmp_path):
    t = read_tables(spark, small)
    store = TableStore(spark, str(tmp_path / "refreshed"))
    refresh_marts_after_load(t, store)
    enlarged = load_feeds(t, TableStore(spark, str(tmp_path / "loaded")))
    stored = _bag(read_marts(t, store).purchase_history)
    assert stored == _bag(purchase_history(enlarged)) != _bag(purchase_history(t))
