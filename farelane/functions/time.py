"""Time expressions: strict purchase timestamps, whole elapsed days, calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts the export uses: a calendar date and a time of day to the second.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def parse_purchase_ts(date_col: Column | str, time_col: Column | str) -> Column:
    """Combine ``yyyy-MM-dd`` and ``HH:mm:ss`` strings into a TIMESTAMP_NTZ.

    Null, empty or differently laid out parts (for example ``05/03/2024``) and
    impossible dates give NULL instead of raising, and no time zone is applied.
    """
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    valid = d.rlike(DATE_PATTERN) & t.rlike(TIME_PATTERN)
    stamp = F.try_make_timestamp_ntz(
        F.substring(d, 1, 4).cast("int"),
        F.substring(d, 6, 2).cast("int"),
        F.substring(d, 9, 2).cast("int"),
        F.substring(t, 1, 2).cast("int"),
        F.substring(t, 4, 2).cast("int"),
        F.substring(t, 7, 2).cast("int"),
    )
    return F.when(valid, stamp)


def _time_of_day(ts: Column) -> Column:
    """Seconds since midnight on the wall clock, with the fraction of the second."""
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.extract(F.lit("SECOND"), ts)


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Whole days elapsed from ``start`` to ``end``: floor(seconds / 86400).

    23:00 to 01:00 the next day is 0 days (``datediff`` would say 1).  Computed
    on the wall clock of TIMESTAMP_NTZ values, so the session time zone and its
    daylight-saving shifts never change the result.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    calendar_days = F.datediff(F.to_date(e), F.to_date(s))
    borrow = F.when(_time_of_day(e) < _time_of_day(s), 1).otherwise(0)
    return (calendar_days - borrow).cast("long")


def month_of(ts: Column | str) -> Column:
    """Month of year, 1 = January."""
    return F.month(ts)


def weekday_of(ts: Column | str) -> Column:
    """Weekday with Monday = 0 and Sunday = 6."""
    return F.weekday(ts)
