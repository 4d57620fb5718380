"""The groups mart and SKU shares: same figures however the work is spread, and little of it shuffled."""

from __future__ import annotations

import pytest

from basketlens import jobs, read_tables
from basketlens.operators import base, history
from basketlens.operators.groups import group_margin, group_margin_last_n, groups
from basketlens.operators.history import pair_line_stats, priced_history, purchase_history, receipt_groups
from basketlens.operators.marts import Marts
from basketlens.operators.offers import sku_share


def _by_pair(df) -> dict:
    return {(r["customer_id"], r["group_id"]): tuple(r)[2:] for r in df.collect()}


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def _plan_top(df) -> str:
    """The joins down to the one of lines and receipts."""
    return df._jdf.queryExecution().executedPlan().toString().split("SortMergeJoin [transaction_id")[0]


def test_busy_customers_have_the_same_figures(spark, small):
    tables = read_tables(spark, small)
    parts = receipt_groups(tables).localCheckpoint()
    whole = _by_pair(groups(tables, parts=parts, with_offer_inputs=True))
    for busy_rows in (0, 40):
        spread = _by_pair(groups(tables, parts=parts, with_offer_inputs=True, busy_rows=busy_rows))
        assert spread.keys() == whole.keys()
        assert all(x == y or x == pytest.approx(y, rel=1e-9) for k in whole for x, y in zip(spread[k], whole[k], strict=True))


def test_one_pass_gives_history_and_line_statistics(spark, small):
    tables = read_tables(spark, small)
    # A price listed twice, and a SKU that its store no longer lists.
    prices = tables.stores.unionByName(tables.stores.where("sku_id % 5 = 0")).where("sku_id % 7 > 0")
    tables = tables.with_tables(stores=prices)
    parts = receipt_groups(tables).localCheckpoint()
    for found, expected in ((priced_history(parts), purchase_history(tables)), (pair_line_stats(tables, parts), pair_line_stats(tables))):
        assert found.count() == expected.count()
        assert found.exceptAll(expected.select(found.columns)).isEmpty()


def test_long_price_lists_give_the_same_history(spark, small, monkeypatch):
    tables = read_tables(spark, small)
    # A price listed twice, and a SKU that its store no longer lists.
    prices = tables.stores.unionByName(tables.stores.where("sku_id % 5 = 0")).where("sku_id % 7 > 0")
    tables = tables.with_tables(stores=prices)
    expected = receipt_groups(tables).localCheckpoint()
    monkeypatch.setattr(history, "BROADCAST_PRICES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        packed = receipt_groups(tables)
        monkeypatch.setattr(history, "PACKED_PRICES", 0)
        joined = receipt_groups(tables)
        for found in (packed, joined):
            found = found.localCheckpoint()
            assert found.count() == expected.count() and found.exceptAll(expected).isEmpty()
        # Joined by store and SKU, the lines themselves are shuffled and sorted once more.
        by_price = "SortMergeJoin [transaction_store_id"
        assert by_price in _plan_top(joined) and by_price not in _plan_top(packed)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_margins_of_many_lines_are_spread_by_their_number(spark, small, monkeypatch):
    expected = [sorted(map(tuple, f(read_tables(spark, small)).collect())) for f in (group_margin, lambda t: group_margin_last_n(t, 3))]
    monkeypatch.setattr(base, "TASK_ROWS", 50)
    tables = read_tables(spark, small)
    tasks = -(-tables.checks.count() // 50)
    for job, rows in ((group_margin(tables), expected[0]), (group_margin_last_n(tables, 3), expected[1])):
        assert f", {tasks})" in job._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, job.collect())) == rows


def test_groups_shuffle_stored_rows_once(spark, small):
    assert _shuffles(jobs.staged_marts(spark, small, "groups").groups) == 0  # read back from storage
    marts = jobs.staged_marts(spark, small, "groups")
    assert _shuffles(groups(marts.tables, parts=marts.receipt_groups)) == 1


def test_sku_shares_are_not_shuffled_once_expanded(spark, small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        marts = Marts(read_tables(spark, small))
        plan = sku_share(marts.tables, corrected=True, marts=marts)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.index("BroadcastHashJoin") < plan.index("SortMergeJoin")


def test_margin_report_adds_up_buyers_without_distinct_counts_by_cell(spark, small):
    assert _shuffles(jobs.margin_report(spark, small)) == 3  # by customer, by cell, and for the total


def test_stored_marts_are_small(spark, small):
    parts = jobs.staged_marts(spark, small, "groups").receipt_groups
    assert all(f.endswith(".zstd.parquet") for f in parts.inputFiles())
    shuffled = groups(read_tables(spark, small), parts=parts)._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(customer_id")[1]
    # Of the price rows only whether there are any is shuffled.
    assert "AS priced" in shuffled
