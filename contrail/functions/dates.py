"""Date and time parsing for dirty exports and messages.

``try_cast`` alone is too lenient for flight dates and message times: it
accepts a bare date where a time is required and ignores padding. Each parser
here first checks the exact text shape with a pattern and then lets
``try_cast`` reject impossible calendar values (30 February, hour 24), so
nothing ever raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Flight dates: ``yyyy-MM-dd`` optionally followed by one space and ``HH:mm:ss``.
FLIGHT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

#: Message times: ``yyyy-MM-dd``, a space or ``T``, ``HH:mm:ss``, optional fraction.
MESSAGE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def readable_date_time(c: Column | str) -> Column:
    """Timestamp of a flight date text, NULL when the text is not readable.

    The text is trimmed of spaces, must be a real calendar date and may carry
    one space and a real time; a date alone means midnight.
    """
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(FLIGHT_DATE_PATTERN), text.try_cast("timestamp_ntz"))


def readable_message_time(c: Column | str) -> Column:
    """Timestamp of a message time text, NULL when unreadable. No trimming."""
    text = _col(c)
    return F.when(text.rlike(MESSAGE_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def start_of(unit: str, c: Column | str) -> Column:
    """The hour or minute (``unit``) in which a zoneless time lies.

    It is put together from the time's own parts: truncation would convert it
    through the session time zone and shift times that the zone skips.
    """
    time = _col(c)
    minute = F.minute(time) if unit == "minute" else F.lit(0)
    return F.make_timestamp_ntz(F.year(time), F.month(time), F.dayofmonth(time), F.hour(time), minute, F.lit(0))


def seconds_between(earlier: Column, later: Column) -> Column:
    """Seconds from one zoneless time to another, fractions kept."""
    def of_day(time: Column) -> Column:
        return F.hour(time) * 3600 + F.minute(time) * 60 + F.date_part(F.lit("SECOND"), time).cast("double")

    return F.date_diff(later, earlier) * F.lit(86400.0) + of_day(later) - of_day(earlier)


def utc_time(c: Column | str) -> Column:
    """The zoneless UTC time of a timestamp, whatever the session time zone is.

    It is counted from 1970, since a cast would go through the session time zone,
    where two moments can have the same local time.
    """
    seconds = (F.unix_micros(_col(c)).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def decimal_hour(c: Column | str) -> Column:
    """Hour of a decimal-hours time (9.5 is 09:30), truncated toward zero.

    24.0 stays 24 rather than wrapping to 0; NULL and NaN give NULL.
    """
    x = _col(c)
    return F.when(~F.isnan(x), x.try_cast("int"))
