"""Bulk load of all base tables from delimited files, then the integrity report.

Foreign keys are not enforced while the tables are appended (files may come
in any order); the report afterwards lists every key, required-value and
reference violation of the loaded tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators.integrity import check_integrity
from basketlens.sources import delimited
from basketlens.tables import Tables


def import_all_and_check(spark: SparkSession, target: str, folder: str, fmt: str = "TSV", separator: str = "\t") -> tuple[Tables, DataFrame, DataFrame]:
    """Append every base table of ``folder`` to the Parquet tables in ``target``.

    Returns the loaded tables, (table_name, rows_loaded) and the integrity
    report, which is also written to ``<target>/integrity_report-<run>.parquet``.
    """
    loaded, counts = delimited.import_all(spark, target, folder, fmt, separator)
    tables, path = Tables(spark, overrides=loaded), f"{target}/integrity_report-{uuid.uuid4().hex}.parquet"
    check_integrity(tables).write.parquet(path)
    return tables, counts, spark.read.parquet(path)
