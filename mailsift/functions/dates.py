"""UTC date handling for ``dateUtcEpoch`` (milliseconds since 1970-01-01T00:00:00Z).

Everything here is independent of the session time zone: timestamps are built as
``timestamp_ntz`` by adding milliseconds to the NTZ epoch, and calendar fields are read from
that wall-clock value, on the proleptic Gregorian calendar.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000

# English abbreviations accepted in a Date header.
WEEKDAY_ABBREVIATIONS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# `Www, D Mon YYYY HH:MM:SS +hhmm (ZZZ)`; groups: local date and time, then sign, hours and
# minutes of the offset.
DATE_HEADER_PATTERN = (
    r"^(?:" + "|".join(WEEKDAY_ABBREVIATIONS) + r"), "
    r"([0-9]{1,2} (?:" + "|".join(MONTH_ABBREVIATIONS) + r") (?!0000)[0-9]{4} "
    r"[0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-])([0-9]{2})([0-9]{2}) \([^()\s]+\)$"
)
DATE_VALUE_FORMAT = "d MMM yyyy HH:mm:ss Z"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def utc_timestamp(ms) -> Column:
    """UTC wall-clock ``timestamp_ntz`` of epoch milliseconds, to the millisecond."""
    return F.timestamp_add("MILLISECOND", _col(ms), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def utc_date(ms) -> Column:
    """UTC calendar ``date`` of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(MS_PER_DAY)).cast("int"))


def utc_date_string(ms) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of epoch milliseconds in UTC, four-digit year, no fraction."""
    return F.substring(utc_timestamp(ms).cast("string"), 1, 19)


def utc_year(ms) -> Column:
    """UTC calendar year (int) of epoch milliseconds."""
    return F.year(utc_date(ms))


def utc_hour(ms) -> Column:
    """UTC hour of day, 0 to 23."""
    return (F.pmod(_col(ms), F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")


def utc_iso_weekday(ms) -> Column:
    """ISO day of week of the UTC date: 1 Monday to 7 Sunday."""
    return F.pmod(F.dayofweek(utc_date(ms)) + F.lit(5), F.lit(7)) + F.lit(1)


def utc_month_string(ms) -> Column:
    """``yyyy-MM`` of the UTC date, four-digit year."""
    return F.substring(utc_date(ms).cast("string"), 1, 7)


def date_partition_keys(ms):
    """Zero-padded UTC ``year``, ``month`` and ``day`` strings, as three named columns."""
    d = utc_date(ms)
    return [
        F.lpad(F.year(d).cast("string"), 4, "0").alias("year"),
        F.lpad(F.month(d).cast("string"), 2, "0").alias("month"),
        F.lpad(F.dayofmonth(d).cast("string"), 2, "0").alias("day"),
    ]


def year_key(ms) -> Column:
    """Four-digit UTC year string used as the ``year=YYYY`` partition value."""
    return F.lpad(utc_year(ms).cast("string"), 4, "0")


def parse_date_header(header) -> Column:
    """Epoch milliseconds of a Date header value, or 0 when absent or unreadable.

    The weekday and parenthesised zone name must be present but do not change the value,
    which comes from the day, month, year, time and numeric offset alone.
    """
    part = lambda i: F.regexp_extract(_col(header), DATE_HEADER_PATTERN, i)
    local = F.unix_millis(F.try_to_timestamp(F.concat(part(1), F.lit(" +0000")), F.lit(DATE_VALUE_FORMAT)))
    minutes = F.concat(part(2), F.lit("1")).try_cast("int") * (part(3).try_cast("int") * 60 + part(4).try_cast("int"))
    return F.coalesce(F.when(part(1) != F.lit(""), local - minutes * 60_000), F.lit(0)).cast("long")
