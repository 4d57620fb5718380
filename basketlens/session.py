"""Session settings for running the jobs on a large cluster.

The jobs rely on adaptive query execution: it measures shuffle outputs at
run time, broadcasts a join side only when its measured size is below the
threshold, splits skewed join partitions (a house card, a carrier bag) and
merges small ones.  Receipt times are zone-free, so the session zone only
affects how timestamps are shown.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CLUSTER_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(builder: SparkSession.Builder, checkpoint_dir: str | None = None) -> SparkSession.Builder:
    """Apply ``CLUSTER_CONF`` to a session builder; ``checkpoint_dir`` names
    the shared folder where jobs stage intermediate marts and stream state."""
    for key, value in CLUSTER_CONF.items():
        builder = builder.config(key, value)
    if checkpoint_dir is not None:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder
