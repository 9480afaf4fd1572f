"""Time expressions: epoch conversions, calendar parts, SAS day counts and the play hash key.

Timestamps are ``timestamp_ntz`` holding UTC wall-clock time. They are built by adding an
interval to the NTZ epoch, so the result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_millis(ms: Column) -> Column:
    """Epoch milliseconds to a UTC ``timestamp_ntz`` that keeps the milliseconds."""
    return F.timestamp_add("MILLISECOND", ms, _epoch())


def epoch_seconds(ms: Column) -> Column:
    """Epoch milliseconds to a UTC ``timestamp_ntz`` truncated to whole seconds (``ms div 1000``)."""
    whole = ms - F.pmod(ms, F.lit(1000))  # integer arithmetic, floor toward earlier seconds
    return F.timestamp_add("MILLISECOND", whole, _epoch())


def epoch_hour(ms: Column) -> Column:
    """Epoch milliseconds to the start of their UTC hour, as ``timestamp_ntz``."""
    return F.timestamp_add("MILLISECOND", ms - F.pmod(ms, F.lit(3_600_000)), _epoch())


# How the four star loads number weekdays.
WEEKDAY_CONVENTIONS = ("monday0", "sunday0", "sunday1")


def weekday_number(t: Column, convention: str = "monday0") -> Column:
    """Weekday number: ``monday0`` (Mon=0..Sun=6), ``sunday0`` (Sun=0..Sat=6) or ``sunday1`` (Sun=1..Sat=7)."""
    if convention == "monday0":
        return F.weekday(t)
    if convention == "sunday0":
        return F.dayofweek(t) - 1
    if convention == "sunday1":
        return F.dayofweek(t)
    raise ValueError(f"unknown weekday convention {convention!r}; use one of {WEEKDAY_CONVENTIONS}")


def calendar_parts(t: Column, convention: str = "monday0") -> list[Column]:
    """hour, day of month, ISO week, month, calendar year and weekday of a timestamp."""
    return [
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        F.weekofyear(t).alias("week"),
        F.month(t).alias("month"),
        F.year(t).alias("year"),
        weekday_number(t, convention).alias("weekday"),
    ]


def sas_date(days: Column, zero_is_null: bool = True) -> Column:
    """SAS day count (days since 1960-01-01) to an ISO 'yyyy-MM-dd' string.

    The fraction is dropped with ``floor``. NULL and NaN give NULL, and so does 0 unless
    ``zero_is_null`` is False (the arrivals load treats day 0 as missing).
    """
    # try_cast: NaN or a count beyond the int range gives NULL instead of failing the job
    d = F.date_add(F.lit("1960-01-01").cast("date"), F.floor(days).try_cast("int"))
    text = F.date_format(d, "yyyy-MM-dd")
    if zero_is_null:
        return F.when(days.isNull() | F.isnan(days) | (days == 0), F.lit(None).cast("string")).otherwise(text)
    return F.when(~F.isnan(days), text)


def play_hash_key(session_id: Column, start_time: Column) -> Column:
    """Lower-case hex MD5 of the session id's decimal text followed by 'yyyy-MM-dd HH:mm:ss'.

    It repeats for plays of one session in one second; NULL if either input is NULL.
    """
    # A cast to text gives the wall-clock time, so no session time zone is involved (a DST gap of the
    # session zone cannot shift it). Formatting the calendar fields costs far more than the hash, so it
    # is left to years that the cast writes in another way.
    year = F.year(start_time)
    fields = F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d",
        year, F.month(start_time), F.dayofmonth(start_time),
        F.hour(start_time), F.minute(start_time), F.second(start_time),
    )
    plain = F.substring(start_time.cast("timestamp_ntz").cast("string"), 1, len("yyyy-MM-dd HH:mm:ss"))
    text = F.when(year.between(1000, 9999), plain).otherwise(fields)
    return F.md5(F.concat(session_id.cast("string"), text))
