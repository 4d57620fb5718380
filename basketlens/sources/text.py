"""Strict typing of text fields: ids, numbers and the tills' timestamp formats.

Every parser returns a (value, ok) pair of columns: ``ok`` is false when the
text is present but does not fit the format, so callers can report the
first failing column of a row instead of silently producing nulls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``\z`` is the very end of a text; ``$`` would also match before a last line feed.
DIGITS = r"^[0-9]+\z"
SIGNED = r"^-?[0-9]+\z"
NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"
# Receipt times from the tills: day first with seconds (one- or two-digit
# hour), or year first without seconds.
DAY_FIRST = r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-5][0-9])\z"
YEAR_FIRST = r"^([0-9]{4})\.([0-9]{2})\.([0-9]{2}) ([0-9]{1,2}):([0-9]{2})\z"
# Timestamps as Spark writes them in delimited exports.
ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-5][0-9](\.[0-9]{1,6})?)\z"


def blank_to_null(text: Column) -> Column:
    """Trim spaces; an empty result is null."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", trimmed)


def parse_id(text: Column, signed: bool = False) -> tuple[Column, Column]:
    value = F.when(text.rlike(SIGNED if signed else DIGITS), text.try_cast("long"))
    return value, text.isNull() | value.isNotNull()


def parse_decimal(text: Column, dtype: str, max_scale: int | None = None) -> tuple[Column, Column]:
    """A plain decimal number rounded half up to ``dtype``'s scale; with
    ``max_scale`` more fraction digits than that fail instead of rounding."""
    fits = text.rlike(NUMBER)
    if max_scale is not None:
        fraction = F.regexp_extract(text, r"\.([0-9]+)\z", 1)
        fits = fits & (F.length(fraction) <= F.lit(max_scale))
    value = F.when(fits, text.try_cast(dtype))
    return value, text.isNull() | value.isNotNull()


def _make(year, month, day, hour, minute, second) -> Column:
    return F.try_make_timestamp_ntz(
        year.cast("int"), month.cast("int"), day.cast("int"), hour.cast("int"), minute.cast("int"),
        second.cast("decimal(16,6)"),
    )


def parse_till_time(text: Column) -> tuple[Column, Column]:
    """'dd.MM.yyyy H:mm:ss' or 'yyyy.MM.dd H:mm'; impossible dates fail."""
    day_first = _make(
        F.regexp_extract(text, DAY_FIRST, 3), F.regexp_extract(text, DAY_FIRST, 2),
        F.regexp_extract(text, DAY_FIRST, 1), F.regexp_extract(text, DAY_FIRST, 4),
        F.regexp_extract(text, DAY_FIRST, 5), F.regexp_extract(text, DAY_FIRST, 6),
    )
    year_first = _make(
        F.regexp_extract(text, YEAR_FIRST, 1), F.regexp_extract(text, YEAR_FIRST, 2),
        F.regexp_extract(text, YEAR_FIRST, 3), F.regexp_extract(text, YEAR_FIRST, 4),
        F.regexp_extract(text, YEAR_FIRST, 5), F.lit("0"),
    )
    value = F.when(text.rlike(DAY_FIRST), day_first).when(text.rlike(YEAR_FIRST), year_first)
    return value, text.isNull() | value.isNotNull()


def parse_any_time(text: Column) -> tuple[Column, Column]:
    """The tills' two formats or 'yyyy-MM-dd HH:mm:ss[.ffffff]'."""
    till, _ = parse_till_time(text)
    iso = _make(
        F.regexp_extract(text, ISO, 1), F.regexp_extract(text, ISO, 2), F.regexp_extract(text, ISO, 3),
        F.regexp_extract(text, ISO, 4), F.regexp_extract(text, ISO, 5), F.regexp_extract(text, ISO, 6),
    )
    value = F.when(text.rlike(ISO), iso).otherwise(till)
    return value, text.isNull() | value.isNotNull()


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first column whose check is false, else null."""
    expr = F.lit(None).cast("string")
    for name, ok in reversed(checks):
        expr = F.when(~ok, F.lit(name)).otherwise(expr)
    return expr
