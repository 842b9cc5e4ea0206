"""Time helpers.

Stored times are `timestamp_ntz` holding UTC. Reporting times are wall-clock times in the
reporting zone, also `timestamp_ntz`, so nothing depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = dt.datetime(1970, 1, 1)


def ntz(value: dt.datetime | dt.date) -> Column:
    """A literal `timestamp_ntz`."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    # Cast from text: a Python datetime literal would pass through the session time zone.
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def to_local(ts: Column, tz: str) -> Column:
    """UTC wall time to wall time in `tz`; the repeated autumn hour maps both UTC hours onto it."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), ts)


def date_to_ntz(d: Column) -> Column:
    """A date as midnight of that day."""
    return d.cast("timestamp_ntz")


def instant_to_utc(ts: Column) -> Column:
    """A `timestamp` instant as UTC wall time, whatever the session zone is."""
    # Through the epoch: a wall time in the session zone may not exist, or exist twice.
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), ntz(_EPOCH))


_ISO_LOCAL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?$"
_ISO_ZONED = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9:.]+(Z|[+-][0-9]{2}:?[0-9]{2})$"


def parse_iso_utc(text: Column) -> Column:
    """ISO-8601 text (with `Z`, an offset, or no zone meaning UTC) as UTC wall time; junk and impossible dates give NULL."""
    return (
        F.when(text.rlike(_ISO_ZONED), instant_to_utc(F.try_to_timestamp(text)))
        .when(text.rlike(_ISO_LOCAL), text.try_cast("timestamp_ntz"))
    )


def epoch_millis_or_iso(text: Column) -> Column:
    """Epoch milliseconds (number or digit text) or ISO text as UTC wall time; anything else NULL."""
    digits = text.rlike(r"^[0-9]{1,15}$")
    millis = F.timestamp_add("MILLISECOND", text.cast("long"), ntz(_EPOCH))
    return F.when(digits, millis).otherwise(parse_iso_utc(text))


def day_boundaries(start: Column, end: Column) -> Column:
    """Calendar-day boundaries crossed from `start` to `end` (23:00 to 01:00 is one)."""
    return F.datediff(F.to_date(end), F.to_date(start)).cast("long")


def hour_boundaries(start: Column, end: Column) -> Column:
    return F.timestamp_diff("HOUR", F.date_trunc("hour", start), F.date_trunc("hour", end))


def minute_boundaries(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MINUTE", F.date_trunc("minute", start), F.date_trunc("minute", end))


def week_boundaries(start: Column, end: Column) -> Column:
    """Monday-week boundaries crossed."""
    return (F.datediff(week_start(end), week_start(start)) / 7).cast("long")


def week_start(ts: Column) -> Column:
    """Monday of the week as a date."""
    return F.date_trunc("week", ts).cast("date")


def month_start(ts: Column) -> Column:
    return F.date_trunc("month", ts).cast("date")


def whole_hours(start: Column, end: Column) -> Column:
    """Elapsed whole hours, floored (negative when `end` is earlier)."""
    return F.floor(F.timestamp_diff("MICROSECOND", start, end) / F.lit(3_600_000_000)).cast("long")


def in_last_full_month(ts: Column, as_of) -> Column:
    """Half-open [first day of the previous month, first day of the as_of month)."""
    this_month = F.date_trunc("month", ntz(as_of))
    return (ts >= F.add_months(this_month, -1).cast("timestamp_ntz")) & (ts < this_month)


def in_last_days(ts: Column, as_of, days: int) -> Column:
    """Half-open [midnight `days` days before as_of, midnight of as_of)."""
    midnight = F.date_trunc("day", ntz(as_of))
    return (ts >= F.date_sub(midnight, days).cast("timestamp_ntz")) & (ts < midnight)
