"""Runnable jobs: each takes a SparkSession and the folder holding the base
tables (one Parquet dataset per table) and returns the job's DataFrame.

Parameters default to the values a typical campaign uses; pass others as
keyword arguments.  Jobs are lazy except where they must check parameters
against the data (one small aggregate) or read the analysis instant.
"""

from __future__ import annotations

import datetime as dt
import zlib

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import backtest, base, baskets, clusters, customers as cu, groups as gr, history as hi, integrity, offers as of
from basketlens.operators import price_response as prices, recommendations, registrations, returns, shared_cards as shared
from basketlens.operators.marts import Marts
from basketlens.plans import dispatch, materialize, reports, scenarios
from basketlens.plans.cohort_retention import cohort_retention as _cohort_retention
from basketlens.plans.margin_report import margin_report as _margin_report
from basketlens.sources import delimited, feeds
from basketlens.sources.scratch import checkpoint_root, work_folder
from basketlens.sources.store import TableStore
from basketlens.streaming import activity, loads
from basketlens.streaming.batchlog import BatchLog
from basketlens.tables import read_tables

PERIOD_FIRST = dt.date(2023, 1, 1)
PERIOD_LAST = dt.date(2024, 6, 30)
CHECK_FACTOR = 1.15
LATEST_RECEIPTS = 10
MAX_CHURN = 3
MAX_DISCOUNT_SHARE = 90
MARGIN_SHARE = 30
VISITS_FIRST = dt.datetime(2024, 7, 1)
VISITS_LAST = dt.datetime(2024, 7, 31)
VISITS_ADDED = 1
CROSS_GROUPS = 3
CROSS_MAX_CHURN = 3
CROSS_MAX_STABILITY = 0.8
CROSS_MAX_SKU_SHARE = 100
CROSS_MAX_SKU_SHARE_OWN = 50
CROSS_MARGIN_SHARE = 10
RECENT_DAYS = 90
BACKTEST_CUT = dt.datetime(2024, 1, 1)
FORECAST_CUT = dt.datetime(2024, 4, 1)
AHEAD_DAYS = 90
MIGRATION_DATES = [dt.date(year, month, 1) for year in range(2020, 2025) for month in (1, 7)]
SCENARIOS = [
    scenarios.Scenario("strict", max_churn=1, max_discount_share=50, margin_share=15),
    scenarios.Scenario("base", max_churn=3, max_discount_share=90, margin_share=30),
    scenarios.Scenario("wide", max_churn=10, max_discount_share=100, margin_share=50),
]
LATEST_ROWS = 3


def _t(spark: SparkSession, folder: str):
    return read_tables(spark, folder)


def staged_marts(spark: SparkSession, folder: str, job: str) -> Marts:
    """Marts whose intermediate steps are written to a fresh folder of this
    run and read back, so each step's joins run once per job."""
    return Marts(_t(spark, folder), staging=TableStore(spark, work_folder(spark, job)))


def _store(spark: SparkSession, job: str) -> TableStore:
    return TableStore(spark, work_folder(spark, job))


def _marts(spark: SparkSession, folder: str, marts: Marts | None, job: str) -> Marts:
    return marts if marts is not None else staged_marts(spark, folder, job)


# ------------------------------------------------------------ base and marts


def analysis_instant(spark: SparkSession, folder: str) -> DataFrame:
    return base.analysis_instant(_t(spark, folder))


def purchase_history(spark: SparkSession, folder: str) -> DataFrame:
    return hi.purchase_history(_t(spark, folder))


def periods(spark: SparkSession, folder: str) -> DataFrame:
    return hi.periods(_t(spark, folder))


def customers(spark: SparkSession, folder: str) -> DataFrame:
    return staged_marts(spark, folder, "customers").customers


def groups(spark: SparkSession, folder: str) -> DataFrame:
    return staged_marts(spark, folder, "groups").groups


def _groups_with_margin(spark: SparkSession, folder: str, job: str, **margin) -> DataFrame:
    m = staged_marts(spark, folder, job)
    return gr.groups(m.tables, parts=m.receipt_groups, **margin)


def groups_margin_last_days(spark: SparkSession, folder: str, days: int = RECENT_DAYS) -> DataFrame:
    return _groups_with_margin(spark, folder, "groups_last_days", margin="last_days", days=days)


def groups_margin_last_n(spark: SparkSession, folder: str, n: int = LATEST_ROWS) -> DataFrame:
    return _groups_with_margin(spark, folder, "groups_last_n", margin="last_n", n=n)


# ------------------------------------------------------------ customers


def check_segment(spark: SparkSession, folder: str) -> DataFrame:
    return cu.check_segment(_t(spark, folder))


def frequency_segment(spark: SparkSession, folder: str) -> DataFrame:
    return cu.frequency_segment(_t(spark, folder))


def churn_segment(spark: SparkSession, folder: str) -> DataFrame:
    return cu.churn_segment(_t(spark, folder))


def customer_segment(spark: SparkSession, folder: str) -> DataFrame:
    m = staged_marts(spark, folder, "customer_segment")
    return cu.customer_segment(m.tables, activity=m.customer_activity)


def recent_store(spark: SparkSession, folder: str) -> DataFrame:
    return cu.recent_store(_t(spark, folder))


def most_visited_store(spark: SparkSession, folder: str) -> DataFrame:
    return cu.most_visited_store(_t(spark, folder))


def primary_store(spark: SparkSession, folder: str) -> DataFrame:
    return cu.primary_store(_t(spark, folder))


# ------------------------------------------------------------ groups


def period_activity(spark: SparkSession, folder: str) -> DataFrame:
    m = staged_marts(spark, folder, "period_activity")
    return gr.period_activity(m.tables, history=m.purchase_history, stats=m.pair_line_stats)


def period_activity_corrected(spark: SparkSession, folder: str) -> DataFrame:
    m = staged_marts(spark, folder, "period_activity_corrected")
    return gr.period_activity(m.tables, corrected=True, history=m.purchase_history, stats=m.pair_line_stats)


def group_affinity(spark: SparkSession, folder: str) -> DataFrame:
    m = staged_marts(spark, folder, "group_affinity")
    return gr.group_affinity(m.tables, history=m.purchase_history, stats=m.pair_line_stats)


def group_affinity_corrected(spark: SparkSession, folder: str) -> DataFrame:
    m = staged_marts(spark, folder, "group_affinity_corrected")
    return gr.group_affinity(m.tables, corrected=True, history=m.purchase_history, stats=m.pair_line_stats)


def group_churn(spark: SparkSession, folder: str) -> DataFrame:
    m = staged_marts(spark, folder, "group_churn")
    return gr.group_churn(m.tables, history=m.purchase_history, stats=m.pair_line_stats)


def group_stability(spark: SparkSession, folder: str) -> DataFrame:
    m = staged_marts(spark, folder, "group_stability")
    return gr.group_stability(m.tables, history=m.purchase_history, stats=m.pair_line_stats)


def group_margin(spark: SparkSession, folder: str) -> DataFrame:
    return gr.group_margin(_t(spark, folder))


def group_margin_last_days(spark: SparkSession, folder: str, days: int = RECENT_DAYS) -> DataFrame:
    return gr.group_margin_last_days(_t(spark, folder), days)


def group_margin_last_n(spark: SparkSession, folder: str, n: int = LATEST_ROWS) -> DataFrame:
    return gr.group_margin_last_n(_t(spark, folder), n)


def group_discounts(spark: SparkSession, folder: str) -> DataFrame:
    m = staged_marts(spark, folder, "group_discounts")
    return gr.group_discounts(m.tables, history=m.purchase_history, stats=m.pair_line_stats)


# ------------------------------------------------------------ offers


def target_check_by_period(spark: SparkSession, folder: str) -> DataFrame:
    return of.target_check_by_period(_t(spark, folder), PERIOD_FIRST, PERIOD_LAST, CHECK_FACTOR)


def target_check_by_count(spark: SparkSession, folder: str) -> DataFrame:
    return of.target_check_by_count(_t(spark, folder), LATEST_RECEIPTS, CHECK_FACTOR)


def target_check(spark: SparkSession, folder: str, method: int = 2) -> DataFrame:
    return of.target_check(
        _t(spark, folder), method, PERIOD_FIRST, PERIOD_LAST, LATEST_RECEIPTS, CHECK_FACTOR
    )


def reward_group(spark: SparkSession, folder: str) -> DataFrame:
    m = staged_marts(spark, folder, "reward_group")
    return of.reward_group(m.tables, MAX_CHURN, MAX_DISCOUNT_SHARE, MARGIN_SHARE, marts=m)


def average_check_offers(spark: SparkSession, folder: str, marts: Marts | None = None, **settings) -> DataFrame:
    """``settings`` replace those of the usual campaign; ``marts`` come from ``stored_marts``, if any."""
    m = _marts(spark, folder, marts, "average_check_offers")
    usual = dict(method=1, first_date=PERIOD_FIRST, last_date=PERIOD_LAST, k=CHECK_FACTOR,
                 max_churn=MAX_CHURN, max_discount_share=MAX_DISCOUNT_SHARE, margin_share=MARGIN_SHARE)
    return of.average_check_offers(m.tables, **usual | settings, marts=m)


def average_check_offers_by_count(spark: SparkSession, folder: str) -> DataFrame:
    m = staged_marts(spark, folder, "average_check_offers_by_count")
    return of.average_check_offers(
        m.tables, method=2, n=LATEST_RECEIPTS, k=CHECK_FACTOR,
        max_churn=MAX_CHURN, max_discount_share=MAX_DISCOUNT_SHARE, margin_share=MARGIN_SHARE, marts=m,
    )


def target_visits(spark: SparkSession, folder: str) -> DataFrame:
    return of.target_visits(_t(spark, folder), VISITS_FIRST, VISITS_LAST, VISITS_ADDED)


def target_visits_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return of.target_visits(_t(spark, folder), VISITS_FIRST, VISITS_LAST, VISITS_ADDED, corrected=True)


def visit_frequency_offers(spark: SparkSession, folder: str) -> DataFrame:
    m = staged_marts(spark, folder, "visit_frequency_offers")
    return of.visit_frequency_offers(
        m.tables, VISITS_FIRST, VISITS_LAST, VISITS_ADDED, MAX_CHURN, MAX_DISCOUNT_SHARE, MARGIN_SHARE, marts=m
    )


def visit_frequency_offers_corrected(spark: SparkSession, folder: str, marts: Marts | None = None, **settings) -> DataFrame:
    """As ``average_check_offers``, for more frequent visits."""
    m = _marts(spark, folder, marts, "visit_frequency_offers_corrected")
    usual = dict(first_ts=VISITS_FIRST, last_ts=VISITS_LAST, added=VISITS_ADDED,
                 max_churn=MAX_CHURN, max_transaction_share=MAX_DISCOUNT_SHARE, margin_share=MARGIN_SHARE)
    return of.visit_frequency_offers(m.tables, **usual | settings, corrected=True, marts=m)


def sku_share(spark: SparkSession, folder: str) -> DataFrame:
    m = staged_marts(spark, folder, "sku_share")
    return of.sku_share(m.tables, marts=m)


def sku_share_corrected(spark: SparkSession, folder: str) -> DataFrame:
    m = staged_marts(spark, folder, "sku_share_corrected")
    return of.sku_share(m.tables, corrected=True, marts=m)


def cross_sell_sku(spark: SparkSession, folder: str) -> DataFrame:
    m = staged_marts(spark, folder, "cross_sell_sku")
    return of.cross_sell_sku(
        m.tables, CROSS_GROUPS, CROSS_MAX_CHURN, CROSS_MAX_STABILITY, CROSS_MAX_SKU_SHARE, marts=m
    )


def cross_sell_offers(spark: SparkSession, folder: str, marts: Marts | None = None, **settings) -> DataFrame:
    """As ``average_check_offers``, for SKUs not yet bought much."""
    m = _marts(spark, folder, marts, "cross_sell_offers")
    usual = dict(groups_count=CROSS_GROUPS, max_churn=CROSS_MAX_CHURN, max_stability=CROSS_MAX_STABILITY,
                 max_sku_share=CROSS_MAX_SKU_SHARE, margin_share=CROSS_MARGIN_SHARE)
    return of.cross_sell_offers(m.tables, **usual | settings, marts=m)


def cross_sell_offers_corrected(spark: SparkSession, folder: str) -> DataFrame:
    m = staged_marts(spark, folder, "cross_sell_offers_corrected")
    return of.cross_sell_offers(
        m.tables, CROSS_GROUPS, CROSS_MAX_CHURN, CROSS_MAX_STABILITY, CROSS_MAX_SKU_SHARE_OWN,
        CROSS_MARGIN_SHARE, corrected=True, marts=m,
    )


# ------------------------------------------------------------ storage, feeds, reports


def check_integrity(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_integrity(_t(spark, folder))


def _conformed(spark: SparkSession, feed: str, typed: feeds.Conformed) -> DataFrame:
    """Commit typed rows and quarantine together; the typed rows as stored."""
    store = TableStore(spark, work_folder(spark, "conform"))
    store.commit(feed, {"data": typed.rows, "quarantine": typed.quarantine})
    return store.read(feed)


def conform_receipt_feed(spark: SparkSession, folder: str) -> DataFrame:
    return _conformed(spark, "receipt_feed", feeds.conform_receipt_feed(_t(spark, folder).receipt_feed))


def conform_check_feed(spark: SparkSession, folder: str) -> DataFrame:
    return _conformed(spark, "check_feed", feeds.conform_check_feed(_t(spark, folder).check_feed))


def receipt_feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Receipt feed rows that were not loaded: unparseable rows with their
    first failing column, and key conflicts."""
    t = _t(spark, folder)
    return feeds.load_receipt_feed(t.receipts, t.receipt_feed).quarantine


def check_feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Line feed rows that were not loaded: unparseable rows with their first
    failing column, and orphans whose receipt is unknown after the header load."""
    t = _t(spark, folder)
    receipts = feeds.load_receipt_feed(t.receipts, t.receipt_feed).table
    return feeds.load_check_feed(t.checks, receipts, t.check_feed).quarantine


def load_receipt_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts with the feed's new ones, which are committed to a fresh store."""
    t = _t(spark, folder)
    store = TableStore(spark, work_folder(spark, "load_receipt_feed"))
    materialize.store_load(store, "receipts", feeds.load_receipt_feed(t.receipts, t.receipt_feed))
    return t.receipts.unionByName(store.read("receipts"))


def load_check_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Enlarged checks (after the receipt load), committed and read back."""
    t = _t(spark, folder)
    store = TableStore(spark, work_folder(spark, "load_check_feed"))
    return materialize.load_feeds(t, store).checks


def mart_folder(spark: SparkSession, folder: str) -> str:
    """Where the marts of the tables in ``folder`` are stored, unless a job is told otherwise."""
    return f"{checkpoint_root(spark)}/marts/{zlib.crc32(folder.rstrip('/').encode()):08x}"


def stored_marts(spark: SparkSession, folder: str, marts_folder: str | None = None) -> Marts:
    """The marts that ``materialize_marts`` stored last, for any number of offer jobs."""
    return materialize.read_marts(_t(spark, folder), TableStore(spark, marts_folder or mart_folder(spark, folder)))


def materialize_marts(spark: SparkSession, folder: str, marts_folder: str | None = None) -> DataFrame:
    """Store the marts in ``marts_folder``, in place of earlier ones; their sizes."""
    store = TableStore(spark, marts_folder or mart_folder(spark, folder))
    return materialize.materialize_marts(_t(spark, folder), store)[1]


def refresh_marts_after_load(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore(spark, work_folder(spark, "refresh"))
    return materialize.refresh_marts_after_load(_t(spark, folder), store)[1]


def export_table(spark: SparkSession, folder: str, table: str = "product_grid", fmt: str = "TSV") -> DataFrame:
    """Write one table as delimited text and return it as read back."""
    target = delimited.table_path(work_folder(spark, "export"), table, fmt)
    delimited.export_table(_t(spark, folder).table(table), target, fmt)
    raw = delimited.read_text_table(spark, target, table, fmt)
    return delimited.type_text_table(raw, table)[0]


def export_all(spark: SparkSession, folder: str, fmt: str = "TSV") -> DataFrame:
    return delimited.export_all(_t(spark, folder), work_folder(spark, "export_all"), fmt)


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.segment_summary(staged_marts(spark, folder, "segment_summary").customers)


def primary_store_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.primary_store_summary(staged_marts(spark, folder, "primary_store_summary").customers)


def group_overview(spark: SparkSession, folder: str) -> DataFrame:
    m = staged_marts(spark, folder, "group_overview")
    return reports.group_overview(m.groups, m.tables.sku_group)


def offer_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Every offer kind for all customers, computed over one shared set of marts."""
    return _campaign(spark, folder, staged_marts(spark, folder, "offer_campaign"))


def _campaign(spark: SparkSession, folder: str, marts: Marts) -> DataFrame:
    return reports.offer_campaign(
        marts,
        average_check_offers(spark, folder, marts=marts),
        visit_frequency_offers_corrected(spark, folder, marts=marts),
        cross_sell_offers(spark, folder, marts=marts),
    )


def offer_mailing_list(spark: SparkSession, folder: str) -> DataFrame:
    marts = staged_marts(spark, folder, "offer_mailing_list")
    return reports.offer_mailing_list(marts.tables, average_check_offers(spark, folder, marts=marts))


# ------------------------------------------------------------ planning ahead


def sku_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """SKUs bought together, as a basis for cross-selling."""
    return baskets.sku_pairs(_t(spark, folder))


def sku_recommendations(spark: SparkSession, folder: str, cut: dt.datetime = FORECAST_CUT, n: int = 10) -> DataFrame:
    """SKUs that each customer never bought but is most likely to want."""
    return recommendations.sku_recommendations(_t(spark, folder), _store(spark, "sku_recommendations"), cut=cut, n=n)


def return_forecast(spark: SparkSession, folder: str, cut: dt.datetime = FORECAST_CUT, days: int = AHEAD_DAYS) -> DataFrame:
    """How likely each customer is to buy again soon."""
    return returns.return_forecast(_t(spark, folder), _store(spark, "return_forecast"), cut=cut, days=days)


def offer_backtest(spark: SparkSession, folder: str, cut: dt.datetime = BACKTEST_CUT, days: int = AHEAD_DAYS) -> DataFrame:
    """Average-check offers made from the year before ``cut``, against what customers then bought."""
    year = dt.date(cut.year - 1, 1, 1), dt.date(cut.year - 1, 12, 31)
    return backtest.offer_backtest(
        _t(spark, folder), _store(spark, "offer_backtest"), cut=cut, days=days, first_date=year[0], last_date=year[1],
        k=CHECK_FACTOR, max_churn=MAX_CHURN, max_discount_share=MAX_DISCOUNT_SHARE, margin_share=MARGIN_SHARE,
    )


def segment_migration(spark: SparkSession, folder: str, dates: list[dt.date] = MIGRATION_DATES) -> DataFrame:
    """How customers move between segments from one date to the next."""
    store = _store(spark, "segment_migration")
    store.commit("activity", {"data": cu.activity_at(_t(spark, folder), dates)})
    return cu.segment_migration(store.read("activity"), dates)


def merge_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """People registered more than once; also stores the cards with one owner for each person."""
    t, store = _t(spark, folder), _store(spark, "merge_registrations")
    store.commit("persons", {"data": registrations.merge_registrations(t.personal_information)})
    persons = store.read("persons")
    store.commit("cards", {"data": registrations.merged_cards(t, persons)})
    return persons


def margin_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and margin by store, product group and month, with every subtotal."""
    history = hi.purchase_history(_t(spark, folder), "transaction_store_id")
    return _margin_report(history, _store(spark, "margin_report"))


def campaign_dispatch(spark: SparkSession, folder: str, control_share: float = 0.1) -> DataFrame:
    """Each person with an offer, their address, and who is held back; also writes the merged cards and the mailings."""
    t, work = _t(spark, folder), work_folder(spark, "campaign_dispatch")
    store = TableStore(spark, work)
    store.commit("cards", {"data": registrations.merged_cards(t, registrations.merge_registrations(t.personal_information))})
    marts = Marts(t.with_tables(cards=store.read("cards")), staging=store)
    store.commit("offers", {"data": _campaign(spark, folder, marts)})
    offers = store.read("offers")
    store.commit("dispatch", {"data": dispatch.campaign_dispatch(offers, marts.customers, t.personal_information, control_share)})
    dispatch.write_mailings(store.read("dispatch"), offers, f"{work}/mailings")
    return store.read("dispatch")


def customer_clusters(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """Customers grouped by the product groups they buy."""
    store = _store(spark, "customer_clusters")
    store.commit("purchase_history", {"data": hi.purchase_history(_t(spark, folder))})
    return clusters.customer_clusters(store.read("purchase_history"), store, k=k)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each month's new customers still buy in later months."""
    return _cohort_retention(_t(spark, folder))


def price_response(spark: SparkSession, folder: str) -> DataFrame:
    """How much more customers buy of each product group when its price drops."""
    return prices.price_response(_t(spark, folder))


def shared_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Cards that were in two shops within half an hour."""
    return shared.shared_cards(_t(spark, folder), minutes=30)


def campaign_scenarios(spark: SparkSession, folder: str, settings: list[scenarios.Scenario] = SCENARIOS) -> DataFrame:
    """How many customers each kind of offer reaches under several sets of limits."""
    store = _store(spark, "campaign_scenarios")
    marts, _ = materialize.materialize_marts(_t(spark, folder), store)
    store.commit("target", {"data": of.target_check_by_period(marts.tables, PERIOD_FIRST, PERIOD_LAST, CHECK_FACTOR)})
    return scenarios.campaign_scenarios(
        marts, store.read("target"), settings, visits=(VISITS_FIRST, VISITS_LAST, VISITS_ADDED),
        cross_sell=dict(groups_count=CROSS_GROUPS, max_stability=CROSS_MAX_STABILITY, max_sku_share=CROSS_MAX_SKU_SHARE),
    )


# ------------------------------------------------------------ approximate segments


def approx_check_segment(spark: SparkSession, folder: str) -> DataFrame:
    m = staged_marts(spark, folder, "approx_check_segment")
    return cu.approx_check_segment(m.tables, activity=m.customer_activity)


def approx_frequency_segment(spark: SparkSession, folder: str) -> DataFrame:
    m = staged_marts(spark, folder, "approx_frequency_segment")
    return cu.approx_frequency_segment(m.tables, activity=m.customer_activity)


# ------------------------------------------------------------ streams


def _table_file(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def stream_receipt_feed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the receipt feed as a stream to its end; the enlarged receipts."""
    t = _t(spark, folder)
    work = work_folder(spark, "stream_receipts")
    feed = loads.feed_stream(spark, _table_file(folder, "receipt_feed"), "receipt_feed")
    return loads.stream_receipt_feed_load(t.receipts, feed, BatchLog(spark, f"{work}/out"), f"{work}/checkpoint")


def stream_check_feed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run both feeds as streams to their end; the enlarged checks."""
    t = _t(spark, folder)
    work = work_folder(spark, "stream_checks")
    receipt_feed = loads.feed_stream(spark, _table_file(folder, "receipt_feed"), "receipt_feed")
    receipts = loads.stream_receipt_feed_load(
        t.receipts, receipt_feed, BatchLog(spark, f"{work}/receipts"), f"{work}/receipts_checkpoint"
    )
    check_feed = loads.feed_stream(spark, _table_file(folder, "check_feed"), "check_feed")
    checks, _ = loads.stream_check_feed_load(
        t.checks, receipts, check_feed, BatchLog(spark, f"{work}/checks"), f"{work}/checks_checkpoint"
    )
    return checks


def stream_purchase_history(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    work = work_folder(spark, "stream_history")
    lines = activity.table_stream(spark, _table_file(folder, "checks"), "checks")
    return activity.stream_purchase_history(t, lines, BatchLog(spark, f"{work}/out"), f"{work}/checkpoint")


def stream_customer_activity(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    work = work_folder(spark, "stream_activity")
    receipts = activity.table_stream(spark, _table_file(folder, "receipts"), "receipts")
    return activity.stream_customer_activity(t, receipts, BatchLog(spark, f"{work}/out"), f"{work}/checkpoint")


def stream_store_daily_takings(spark: SparkSession, folder: str) -> DataFrame:
    work = work_folder(spark, "stream_takings")
    receipts = activity.table_stream(spark, _table_file(folder, "receipts"), "receipts")
    return activity.stream_store_daily_takings(spark, receipts, BatchLog(spark, f"{work}/out"), f"{work}/checkpoint")
