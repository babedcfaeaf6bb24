"""Clock, timestamp and duration expressions.

All are built-in Column expressions, so they run inside whole-stage code
generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A published clock: one or two ASCII digits, 'h' or 'H', one or two digits,
# and nothing else (no spaces, no trailing newline).
CLOCK_PATTERN = r"^([0-9]{1,2})[hH]([0-9]{1,2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock_hour(text: Column | str) -> Column:
    text = _col(text)
    return F.when(
        text.rlike(CLOCK_PATTERN),
        F.regexp_extract(text, CLOCK_PATTERN, 1).cast("int"),
    )


def clock_minute(text: Column | str) -> Column:
    text = _col(text)
    return F.when(
        text.rlike(CLOCK_PATTERN),
        F.regexp_extract(text, CLOCK_PATTERN, 2).cast("int"),
    )


def clock_is_valid(text: Column | str) -> Column:
    """True when the text is a well-formed clock with hour 0-23, minute 0-59."""
    h, m = clock_hour(text), clock_minute(text)
    return F.coalesce(h.between(0, 23) & m.between(0, 59), F.lit(False))


def parse_clock(page_date: Column | str, text: Column | str) -> Column:
    """Page date plus a clock such as ``09h30`` -> TIMESTAMP_NTZ, else NULL."""
    page_date = _col(page_date)
    h, m = clock_hour(text), clock_minute(text)
    return F.when(
        clock_is_valid(text),
        F.make_timestamp_ntz(
            F.year(page_date), F.month(page_date), F.dayofmonth(page_date), h, m, F.lit(0)
        ),
    )


def round_to_hour(ts: Column | str) -> Column:
    """Nearest hour of the day; minute 30 rounds up and 23:30 wraps to 0.

    Seconds never push a value over the half hour: 09:29:59 gives 9.
    """
    ts = _col(ts)
    return F.hour(ts + F.expr("INTERVAL 30 MINUTES")).cast("int")


def duration_seconds(begin_ts: Column | str, end_ts: Column | str) -> Column:
    """Signed whole seconds of wall-clock time from start to end (negative when end < start).

    Taken from the dates and clock readings, so no time zone's clock change counts.
    """
    begin_ts, end_ts = _col(begin_ts), _col(end_ts)
    days = F.datediff(end_ts, begin_ts).cast("long")
    return days * 86400 + _second_of_day(end_ts) - _second_of_day(begin_ts)


def _second_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def seconds_to_hours(seconds: Column | str) -> Column:
    return _col(seconds).cast("double") / F.lit(3600.0)
