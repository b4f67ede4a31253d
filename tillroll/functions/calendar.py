"""Calendar labels of zone-less timestamps.

All of them work on the date or the clock fields as written, so the session
time zone never shifts a row into another day, month or hour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def order_day(ts: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def year_month(ts: Column | str) -> Column:
    """'YYYY-MM' label of a timestamp, taken from its date."""
    return F.substring(F.to_date(_col(ts)).cast("string"), 1, 7)


def month_start(ts: Column | str) -> Column:
    """First day of the timestamp's month, as a date.

    Group on this and label the groups with :func:`month_label` afterwards:
    truncating a date is much cheaper per row than formatting text.
    """
    return F.trunc(F.to_date(_col(ts)), "MM")


def month_label(month: Column | str) -> Column:
    """'YYYY-MM' label of a month's first day."""
    return F.substring(_col(month).cast("string"), 1, 7)


def calendar_year(ts: Column | str) -> Column:
    return F.year(_col(ts))


def iso_weekday(ts: Column | str) -> Column:
    """ISO day of week: 1 Monday to 7 Sunday."""
    return (F.weekday(F.to_date(_col(ts))) + 1).cast("int")


def hour_of_day(ts: Column | str) -> Column:
    return F.hour(_col(ts)).cast("int")


def wall_clock_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to the timestamp, read off its calendar fields.

    Built from the date and the clock fields only, so no session time zone
    is involved: Spark's own timestamp difference converts zone-less values
    through the session zone, which moves times inside a daylight-saving gap.
    """
    c = _col(ts)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    minutes = (F.hour(c) * 60 + F.minute(c)).cast("long")
    micros = (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")
    return (days * 1440 + minutes) * 60_000_000 + micros


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (truncated); negative when end is earlier."""
    diff = wall_clock_micros(end) - wall_clock_micros(start)
    return F.when(diff >= 0, F.floor(diff / 1_000_000)).otherwise(-F.floor(-diff / 1_000_000)).cast(
        "long"
    )


def midnight(date_text: str) -> Column:
    """A 'YYYY-MM-DD' literal as a zone-less midnight timestamp."""
    return F.lit(date_text).cast("date").cast("timestamp_ntz")
