"""Plan checks: no Python UDF and no Cartesian product in the main jobs."""

from __future__ import annotations

import pytest

from basketlens import jobs

JOBS = ["purchase_history", "periods", "customers", "groups", "reward_group", "cross_sell_offers",
        "cross_sell_offers_corrected", "period_activity", "group_stability"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_udf_or_cartesian_product(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan

