"""Time rules: ISO-8601 parsing, differences, periods and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Date, 'T' or space, time, optional fraction, optional 'Z'.
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$"


def iso_instant(c: Column | str) -> Column:
    """Parse an ISO-8601 date-time as a UTC timestamp.

    Date and time may be separated by 'T' or a space, a trailing 'Z' and a
    fraction of a second are optional.  Null, empty, other shapes or
    impossible values (such as 30 February) give null.  A value without 'Z'
    is read in the session time zone, which jobs pin to UTC.  The shape is
    checked by one regular expression; the parse itself is Spark's native
    string-to-timestamp cast.
    """
    s = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(s.rlike(ISO_DATE_TIME), s.try_cast("timestamp"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double; null if either is null."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def month_start(ts: Column) -> Column:
    """First day of the UTC month of ``ts``."""
    return F.to_date(F.date_trunc("month", ts))


def quarter_start(ts: Column) -> Column:
    """First day of the UTC quarter of ``ts``."""
    return F.to_date(F.date_trunc("quarter", ts))


def week_label(ts: Column) -> Column:
    """'Monday/Sunday' label of the ISO week holding ``ts``."""
    monday = F.to_date(F.date_trunc("week", ts))
    return F.concat_ws("/", F.date_format(monday, "yyyy-MM-dd"), F.date_format(F.date_add(monday, 6), "yyyy-MM-dd"))


def duration_label(seconds: Column) -> Column:
    """Readable duration: hours under a day, days under a year, else years."""
    day = 86400.0
    return (
        F.when(seconds.isNull() | (seconds < 0), F.lit("N/A"))
        .when(seconds < day, F.concat(F.format_number(seconds / 3600.0, 1), F.lit(" hours")))
        .when(seconds < 365 * day, F.concat(F.format_number(seconds / day, 1), F.lit(" days")))
        .otherwise(F.concat(F.format_number(seconds / day / 365.25, 2), F.lit(" years")))
    )
