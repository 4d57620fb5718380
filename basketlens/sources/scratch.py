"""Folders for what a job writes and reads again during one run."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The folder that driver and executors share for checkpoints and staged tables.

    ``spark.checkpoint.dir`` names it.  Only a session whose master is
    ``local`` may do without: it gets a private temporary folder, which no
    other machine would see.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="basketlens-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


#: For each open ``removed_afterwards`` block the folders made since it began.
_made: list[list[str]] = []


def work_folder(spark: SparkSession, job: str) -> str:
    """A fresh path for one run of a job that writes tables."""
    path = f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex}"
    for made in _made:
        made.append(path)
    return path


@contextmanager
def removed_afterwards(spark: SparkSession) -> Iterator[None]:
    """Remove the work folders that jobs make inside the block when it ends.

    A job's result may be read from its folder, so store or collect it inside
    the block.  Exports and loads that name no folder of their own go too;
    marts stored for later jobs stay.
    """
    made: list[str] = []
    _made.append(made)
    try:
        yield
    finally:
        _made[:] = [x for x in _made if x is not made]
        for folder in made:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
