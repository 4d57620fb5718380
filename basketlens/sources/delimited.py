"""CSV/TSV import and export of the base tables.

Export writes a header line and one line per row.  Fields holding the
separator, a quote, a carriage return or a newline are quoted with inner
quotes doubled; an empty string is written as ``""`` and a null as an
unquoted empty field, so the two read back apart.  Text is written byte for
byte.  The output of one table is a folder of part files written in parallel.

Import binds fields to columns by position, ignores the header line, and
types every field by the table's declared schema; any field that does not
parse, or a null or repeated primary key, fails the whole file before
anything is appended.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.sources.scratch import work_folder
from basketlens.sources.text import blank_to_null, first_failure, parse_any_time, parse_decimal, parse_id
from basketlens.tables import BASE_TABLES, SCHEMAS

PRIMARY_KEYS: dict[str, str] = {
    "personal_information": "customer_id",
    "sku_group": "group_id",
    "cards": "customer_card_id",
    "product_grid": "sku_id",
    "receipts": "transaction_id",
}


def separator_for(fmt: str, separator: str = "\t") -> str:
    """Tab when the format is exactly 'TSV', otherwise the given separator."""
    return "\t" if fmt == "TSV" else separator


def table_path(folder: str, table: str, fmt: str) -> str:
    return os.path.join(folder, f"{table}.{fmt.lower()}")


def _text_options(sep: str) -> dict[str, str]:
    return {
        "header": "true",
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "nullValue": "",
        "emptyValue": '""',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "encoding": "UTF-8",
        "lineSep": "\n",
    }


def _plain(field: T.StructField) -> Column:
    """A decimal as digits with a point; other columns as they are."""
    column = F.col(field.name)
    if not isinstance(field.dataType, T.DecimalType) or not field.dataType.scale:
        return column
    scale = field.dataType.scale
    # Only values below a millionth are written with exponents; building digits is slow.
    if scale <= 6:
        return column.cast("string")
    digits = (F.abs(column) * F.lit(10**scale).cast(f"decimal({scale + 1},0)")).cast("decimal(38,0)").cast("string")
    digits = F.when(F.length(digits) > scale, digits).otherwise(F.lpad(digits, scale + 1, "0"))
    sign = F.when(column < 0, "-").otherwise("")
    small = F.when(column.isNotNull(), F.concat(sign, F.substring(digits, F.lit(1), F.length(digits) - scale), F.lit("."), F.right(digits, F.lit(scale))))
    return F.when(F.abs(column) >= F.lit("0.000001").cast(field.dataType), column.cast("string")).otherwise(small)


def export_table(df: DataFrame, path: str, fmt: str = "TSV", separator: str = "\t") -> None:
    """Write ``df`` as delimited text with a header under ``path``.

    Decimals are written plainly, without exponents.  A line of nulls alone
    would be blank and lost, so it gets ``""`` in the first column that is not
    text, where that reads as null.
    """
    columns = {field.name: _plain(field) for field in df.schema.fields}
    number = next((f.name for f in df.schema.fields if not isinstance(f.dataType, T.StringType)), None)
    if number:
        blank = F.coalesce(*(F.col(c).cast("string") for c in df.columns)).isNull()
        columns[number] = F.when(blank, "").otherwise(columns[number].cast("string"))
    columns = [c.alias(name) for name, c in columns.items()]
    df.select(*columns).write.mode("errorifexists").options(**_text_options(separator_for(fmt, separator))).csv(path)


def read_text_table(spark: SparkSession, path: str, table: str, fmt: str = "TSV", separator: str = "\t") -> DataFrame:
    """The raw fields of a delimited file as strings, bound by position to the
    table's columns (null for an unquoted empty field, '' for a quoted one)."""
    schema = T.StructType([T.StructField(f.name, T.StringType()) for f in SCHEMAS[table].fields])
    opts = _text_options(separator_for(fmt, separator))
    # The reader turns an unquoted empty field into ``nullValue`` and a quoted
    # one into ``emptyValue``, then maps ``nullValue`` to null; a marker no
    # text holds keeps the two apart.
    opts["nullValue"] = "\u0000"
    opts["emptyValue"] = ""
    return (
        spark.read.schema(schema)
        .options(**opts)
        # Only text can hold a line feed; files without any are split among tasks.
        .option("multiLine", any(isinstance(f.dataType, T.StringType) for f in SCHEMAS[table].fields))
        .option("mode", "FAILFAST")
        .option("enforceSchema", "true")
        .csv(path)
    )


def _typed(field: T.StructField, text: Column) -> tuple[Column, Column]:
    dtype = field.dataType
    if isinstance(dtype, T.StringType):
        return text, F.lit(True)
    text = blank_to_null(text)
    if isinstance(dtype, T.LongType):
        return parse_id(text, signed=True)
    if isinstance(dtype, T.DecimalType):
        return parse_decimal(text, dtype.simpleString())
    if isinstance(dtype, T.TimestampNTZType):
        return parse_any_time(text)
    raise TypeError(f"no text parser for {dtype}")


def type_text_table(raw: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Typed rows plus one column ``_failed`` naming the first field that
    did not parse (null when the row is fine)."""
    values, checks = [], []
    for field in SCHEMAS[table].fields:
        value, ok = _typed(field, F.col(field.name))
        values.append(value.alias(field.name))
        checks.append((field.name, ok))
    staged = raw.select(*values, first_failure(checks).alias("_failed"))
    return staged.drop("_failed"), staged


class DelimitedImportError(ValueError):
    """A delimited file that cannot be appended as a whole."""


def import_table(
    spark: SparkSession,
    target: DataFrame,
    table: str,
    path: str,
    fmt: str = "TSV",
    separator: str = "\t",
) -> DataFrame:
    """``target`` with the rows of the delimited file at ``path`` appended.

    Fails, leaving the caller's table untouched, when a field does not parse
    or a primary key would be null or repeated (within the file or against
    ``target``).  One distributed pass counts all violations.
    """
    typed, staged = type_text_table(read_text_table(spark, path, table, fmt, separator), table)
    _check_rows(target, staged, table)
    return target.unionByName(typed.select(target.columns))


def _check_rows(target: DataFrame, staged: DataFrame, table: str) -> int:
    """The number of ``staged`` rows, as ``type_text_table`` gives them; fails if ``target`` can't take them all."""
    key = PRIMARY_KEYS.get(table)
    probe = staged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_failed").isNotNull()).alias("bad"),
        F.first(F.col("_failed"), ignorenulls=True).alias("first_bad"),
        *( [F.count_if(F.col(key).isNull()).alias("null_keys")] if key else [] ),
    ).first()
    if probe["bad"]:
        raise DelimitedImportError(f"{table}: {probe['bad']} rows fail to parse (first in column {probe['first_bad']})")
    if key:
        if probe["null_keys"]:
            raise DelimitedImportError(f"{table}: {probe['null_keys']} rows have a null {key}")
        combined = target.select(key).unionByName(staged.select(key))
        repeated = combined.groupBy(key).count().where(F.col("count") > 1).limit(1).count()
        if repeated:
            raise DelimitedImportError(f"{table}: the file repeats a {key} or repeats one already loaded")
    return probe["rows"]


def append_table(spark: SparkSession, target: str, table: str, path: str, fmt: str = "TSV", separator: str = "\t") -> DataFrame:
    """Append a delimited file to the Parquet table at ``target``, which is made if absent.

    Everything is checked first, as ``import_table`` does, and the rows are
    committed together, so a failed import leaves the table as it was.
    Returns the table as it is then.
    """
    return _append(spark, target, table, path, fmt, separator)[0]


def _append(spark: SparkSession, target: str, table: str, path: str, fmt: str, separator: str) -> tuple[DataFrame, int]:
    """``append_table``, and the number of rows added."""
    home = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    there = home.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(home)
    before = spark.read.schema(SCHEMAS[table]).parquet(target) if there else empty_table(spark, table)
    # Parsing text takes most of the time: it is done once, and the checks read the typed rows.
    typed = work_folder(spark, f"typed-{table}")
    type_text_table(read_text_table(spark, path, table, fmt, separator), table)[1].write.parquet(typed)
    staged = spark.read.parquet(typed)
    rows = _check_rows(before, staged, table)
    staged.drop("_failed").write.mode("append").parquet(target)
    return spark.read.schema(SCHEMAS[table]).parquet(target), rows


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[table])


def export_all(tables, folder: str, fmt: str = "TSV", separator: str = "\t") -> DataFrame:
    """Write every base table to ``<folder>/<table>.<fmt>``; returns
    (table_name, rows_written) counted from the tables as written."""
    spark = tables.spark
    counts = []
    for name in BASE_TABLES:
        df = tables.table(name)
        export_table(df, table_path(folder, name, fmt), fmt, separator)
        counts.append((name, read_text_table(spark, table_path(folder, name, fmt), name, fmt, separator).count()))
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")


def import_all(spark: SparkSession, target: str, folder: str, fmt: str = "TSV", separator: str = "\t") -> tuple[dict[str, DataFrame], DataFrame]:
    """Append every base table from ``<folder>/<table>.<fmt>`` to ``<target>/<table>.parquet``.

    Returns the tables after it and (table_name, rows_loaded).  Foreign keys
    are not enforced while loading; run ``check_integrity`` on the result.
    """
    loaded, counts = {}, []
    for name in BASE_TABLES:
        path = table_path(folder, name, fmt)
        loaded[name], rows = _append(spark, f"{target}/{name}.parquet", name, path, fmt, separator)
        counts.append((name, rows))
    return loaded, spark.createDataFrame(counts, "table_name string, rows_loaded bigint")
