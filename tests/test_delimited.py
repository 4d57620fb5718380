"""Delimited export and import keep every row, byte for byte.

The product names below are made up for the test and hold the characters
that need quoting: tab, comma, quote, newline, an empty string and a null.
"""

from __future__ import annotations

import os

import pytest

from basketlens.sources import delimited
from basketlens.tables import SCHEMAS

NAMES = ["plain", "tab\there", 'say "hi"', "line\nbreak", "", None, "  padded  ", "Ёлка", "comma, too"]


@pytest.mark.parametrize("fmt,sep", [("TSV", ","), ("CSV", ","), ("csv", ";")])
def test_round_trip(spark, tmp_path, fmt, sep):
    rows = [(i + 1, name, 7 if i % 2 else None) for i, name in enumerate(NAMES)]
    df = spark.createDataFrame(rows, SCHEMAS["product_grid"])
    path = os.path.join(tmp_path, f"product_grid.{fmt.lower()}")
    delimited.export_table(df, path, fmt, sep)
    back = delimited.import_table(spark, delimited.empty_table(spark, "product_grid"), "product_grid", path, fmt, sep)
    assert sorted(back.collect()) == sorted(df.collect())


def test_import_rejects_repeated_key(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", 1), (1, "b", 2)], SCHEMAS["product_grid"])
    path = os.path.join(tmp_path, "product_grid.tsv")
    delimited.export_table(df, path)
    with pytest.raises(ValueError):
        delimited.import_table(spark, delimited.empty_table(spark, "product_grid"), "product_grid", path)


def test_import_rejects_unparseable_field(spark, tmp_path):
    df = spark.createDataFrame([("1", "a", "x1")], "a string, b string, c string")
    path = os.path.join(tmp_path, "product_grid.tsv")
    df.write.option("header", "true").option("sep", "\t").csv(path)
    with pytest.raises(ValueError):
        delimited.import_table(spark, delimited.empty_table(spark, "product_grid"), "product_grid", path)


def test_every_odd_number_survives(spark, tmp_path):
    """Made-up lines with quantities that are often written with exponents, and a negative id."""
    from decimal import Decimal

    rows = [(-5, 1, Decimal(q), Decimal("1.00"), None, Decimal("-0.05")) for q in ("0", "0.0000001", "-0.5", "1234567890.0123456789")]
    df = spark.createDataFrame([*rows, (None,) * 6], SCHEMAS["checks"])
    path = os.path.join(tmp_path, "checks.tsv")
    delimited.export_table(df, path)
    assert not any("E" in line for line in spark.read.text(path).toPandas()["value"][1:] if "_" not in line)
    back = delimited.import_table(spark, delimited.empty_table(spark, "checks"), "checks", path)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_all_tables_with_odd_rows_come_back(spark, data_dir, tmp_path):
    from basketlens import read_tables
    from basketlens.plans.bulk import import_all_and_check

    tables = read_tables(spark, os.path.join(data_dir, "odd"))
    counts = {r[0]: r[1] for r in delimited.export_all(tables, str(tmp_path / "text")).collect()}
    loaded, imported, report = import_all_and_check(spark, str(tmp_path / "tables"), str(tmp_path / "text"))
    assert {r[0]: r[1] for r in imported.collect()} == counts
    assert report.columns
    for name in delimited.BASE_TABLES:
        before, after = tables.table(name), loaded.table(name).select(*tables.table(name).columns)
        assert before.count() == counts[name]
        assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty(), name


def test_import_all_reads_each_text_once(spark, small, tmp_path, monkeypatch):
    from basketlens import read_tables

    delimited.export_all(read_tables(spark, small), str(tmp_path / "text"))
    read, files = delimited.read_text_table, []
    monkeypatch.setattr(delimited, "read_text_table", lambda spark, path, *rest: files.append(path) or read(spark, path, *rest))
    delimited.import_all(spark, str(tmp_path / "tables"), str(tmp_path / "text"))
    assert len(files) == len(set(files)) == len(delimited.BASE_TABLES)
