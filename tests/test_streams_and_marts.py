"""Streams end in the same tables as the batch jobs; stored marts equal
their queries; approximate segments stay within their tolerance."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from basketlens import jobs, read_tables
from basketlens.operators.customers import approx_check_segment, approx_frequency_segment, check_segment, frequency_segment
from basketlens.plans.materialize import materialize_marts, read_marts
from basketlens.sources.store import TableStore


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_stream_loads_equal_batch_loads(spark, small):
    assert _bag(jobs.stream_receipt_feed_load(spark, small)) == _bag(jobs.load_receipt_feed(spark, small))
    assert _bag(jobs.stream_check_feed_load(spark, small)) == _bag(jobs.load_check_feed(spark, small))


def test_stored_marts_equal_queries(spark, small, tmp_path):
    tables = read_tables(spark, small)
    store = TableStore(spark, str(tmp_path / "store"))
    marts, sizes = materialize_marts(tables, store)
    assert {r.mart_name: r.rows for r in sizes.collect()} == {
        "purchase_history": jobs.purchase_history(spark, small).count(),
        "periods": jobs.periods(spark, small).count(),
        "customers": jobs.customers(spark, small).count(),
        "groups": jobs.groups(spark, small).count(),
    }
    assert _bag(marts.customers) == _bag(jobs.customers(spark, small))


def test_purchase_periods_are_stored_once(spark, small, tmp_path):
    """Nothing beside the marts repeats the first purchase of each customer and group."""
    store = TableStore(spark, str(tmp_path / "store"))
    materialize_marts(read_tables(spark, small), store)
    version = os.path.dirname(store.path("marts", store.current_version("marts")))
    parts = [part for part in os.listdir(version) if os.path.isdir(os.path.join(version, part))]
    assert [part for part in parts if "first_group_purchase_date" in store.read("marts", part).columns] == ["periods"]


def test_stopped_build_leaves_the_last_complete_marts(spark, small, tmp_path, monkeypatch):
    tables, store = read_tables(spark, small), TableStore(spark, str(tmp_path / "store"))
    with pytest.raises(ValueError):
        read_marts(tables, store)
    materialize_marts(tables, store)
    before = _bag(read_marts(tables, store).customers)
    fewer = tables.with_tables(receipts=tables.receipts.where("transaction_id % 2 = 0"))

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr("basketlens.operators.marts.groups_ops.groups", stop)
        materialize_marts(fewer, store)
    assert _bag(read_marts(tables, store).customers) == before
    # Started again, the build replaces all four marts.
    marts, _ = materialize_marts(fewer, store)
    assert _bag(read_marts(fewer, store).customers) == _bag(marts.customers) != before
    assert marts.purchase_history.where("transaction_id % 2 = 1").isEmpty() and not marts.groups.isEmpty()


def test_offers_from_stored_marts_do_not_read_receipt_lines(spark, small, tmp_path):
    jobs.materialize_marts(spark, small, str(tmp_path / "marts"))
    marts = jobs.stored_marts(spark, small, str(tmp_path / "marts"))
    for job in (jobs.average_check_offers, jobs.visit_frequency_offers_corrected, jobs.cross_sell_offers):
        offers = job(spark, small, marts)
        assert not any("checks.parquet" in file for file in offers.inputFiles())
        assert _bag(offers) == _bag(job(spark, small))


def test_uncommitted_version_is_ignored(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.commit("t", {"data": spark.range(3)})
    # A version folder without its marker, as a stopped run leaves it.
    spark.range(10).write.parquet(os.path.join(tmp_path, "store", "t", "v=1", "data"))
    assert store.read("t").count() == 3
    store.commit("t", {"data": spark.range(5)})
    assert store.read("t").count() == 5


def test_approx_segments_close_to_exact(spark, data_dir):
    tables = read_tables(spark, os.path.join(data_dir, "sf0.01"))
    for exact_fn, approx_fn, col in (
        (check_segment, approx_check_segment, "customer_average_check_segment"),
        (frequency_segment, approx_frequency_segment, "customer_frequency_segment"),
    ):
        exact = {r.customer_id: r[col] for r in exact_fn(tables).collect()}
        approx = {r.customer_id: r[col] for r in approx_fn(tables).collect()}
        assert exact.keys() == approx.keys()
        differing = sum(1 for k in exact if exact[k] != approx[k])
        assert differing <= 0.03 * len(exact)
