"""Work folders go when their block ends, and nothing else does."""

from __future__ import annotations

import os

import pytest

from basketlens import jobs
from basketlens.sources.scratch import checkpoint_root, removed_afterwards, work_folder


def _folders(spark):
    return set(os.listdir(checkpoint_root(spark).removeprefix("file:")))


def test_only_folders_made_inside_are_removed(spark, small):
    spark.range(1).write.parquet(work_folder(spark, "earlier"))
    before = _folders(spark)
    with removed_afterwards(spark):
        rows = jobs.conform_receipt_feed(spark, small).collect()
        assert rows and _folders(spark) > before
    assert _folders(spark) == before
    with pytest.raises(RuntimeError), removed_afterwards(spark):
        with removed_afterwards(spark):
            spark.range(1).write.parquet(work_folder(spark, "inner"))
        spark.range(1).write.parquet(work_folder(spark, "outer"))
        raise RuntimeError("stopped")
    assert _folders(spark) == before
    spark.range(1).write.parquet(work_folder(spark, "later"))
    assert len(_folders(spark)) == len(before) + 1
