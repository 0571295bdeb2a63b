"""UTC dates and clock text from epoch values, independent of the session time zone.

``to_date`` and ``date_format`` on TIMESTAMP follow ``spark.sql.session.timeZone``;
these helpers work from epoch arithmetic (and DATE values, which carry no
zone), so a job gives the same answer whatever the session's zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000


def utc_date_of_ms(ms: Column) -> Column:
    """The UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(ms / F.lit(DAY_MS)).cast("int"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a TIMESTAMP."""
    return utc_date_of_ms(F.unix_millis(ts))


def utc_clock(ms: Column) -> Column:
    """``HH:mm:ss`` of an epoch-millisecond value in UTC."""
    of_day = F.pmod(ms, F.lit(DAY_MS))
    return F.format_string("%02d:%02d:%02d", F.floor(of_day / 3_600_000).cast("int"),
                           F.floor(F.pmod(of_day, F.lit(3_600_000)) / 60_000).cast("int"),
                           F.floor(F.pmod(of_day, F.lit(60_000)) / 1000).cast("int"))


def utc_datetime_text(ms: Column, sep: str = "T") -> Column:
    """``yyyy-MM-dd<sep>HH:mm:ss`` of an epoch-millisecond value in UTC."""
    return F.concat(F.date_format(utc_date_of_ms(ms), "yyyy-MM-dd"), F.lit(sep), utc_clock(ms))


def utc_iso_ms(ms: Column) -> Column:
    """ISO-8601 UTC with ``.SSS`` only when the milliseconds are not zero, then ``Z``."""
    frac = F.pmod(ms, F.lit(1000))
    return F.concat(utc_datetime_text(ms), F.when(frac != 0, F.format_string(".%03d", frac.cast("int")))
                    .otherwise(F.lit("")), F.lit("Z"))


def utc_midnight_ms(date_text: Column, pattern: str) -> Column:
    """Epoch ms of 00:00 UTC on the date ``date_text`` spells in ``pattern``; null if it does not parse."""
    parsed = F.to_date(F.try_to_timestamp(date_text, F.lit(pattern)))
    return F.unix_date(parsed).cast("bigint") * F.lit(DAY_MS)


def utc_text_to_ms(text: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Epoch ms of a date-time text read as UTC; null if it does not parse.

    The text is parsed, then its wall-clock fields (which do not depend on
    the session zone) are summed as UTC.
    """
    wall = F.try_to_timestamp(text, F.lit(pattern)).cast("timestamp_ntz")
    return (F.unix_date(F.to_date(wall)).cast("bigint") * F.lit(DAY_MS)
            + F.hour(wall).cast("bigint") * 3_600_000 + F.minute(wall).cast("bigint") * 60_000
            + F.second(wall).cast("bigint") * 1000 + F.date_format(wall, "SSS").cast("bigint"))
