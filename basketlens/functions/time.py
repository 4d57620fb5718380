"""Time-zone-free arithmetic on TIMESTAMP_NTZ columns.

Receipt times carry no time zone.  Spark's epoch helpers either reject NTZ
values or route them through the session zone, where a daylight-saving gap
changes an elapsed time.  These helpers build the epoch offset from the
calendar fields instead, so elapsed times never depend on the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a TIMESTAMP_NTZ value."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    seconds = F.date_part(F.lit("SECOND"), ts)  # decimal(8,6): seconds with fraction
    return (
        F.unix_date(F.to_date(ts)).cast("long") * F.lit(MICROS_PER_DAY)
        + F.hour(ts).cast("long") * F.lit(3_600 * MICROS_PER_SECOND)
        + F.minute(ts).cast("long") * F.lit(60 * MICROS_PER_SECOND)
        + (seconds * F.lit(MICROS_PER_SECOND)).cast("long")
    )


def micros_to_days(micros: Column) -> Column:
    """Elapsed microseconds as fractional days (double)."""
    return micros.cast("double") / F.lit(float(MICROS_PER_DAY))


def micros_to_seconds(micros: Column) -> Column:
    """Elapsed microseconds as fractional seconds (double)."""
    return micros.cast("double") / F.lit(float(MICROS_PER_SECOND))


def ntz_literal(value) -> Column:
    """A Python datetime or date as a TIMESTAMP_NTZ literal (midnight for a date).

    The value goes through its ISO text, so the session zone never shifts it.
    """
    text = value.isoformat(sep=" ") if hasattr(value, "hour") else value.isoformat()
    return F.lit(text).cast("timestamp_ntz")
