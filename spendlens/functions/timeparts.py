"""Report-moment arithmetic and local-time column expressions.

Bounds are computed from the caller's ``as_of`` in UTC as fixed multiples of
24 hours, so a daylight-saving change in the report zone never stretches a
window. The session must be in UTC (see ``spendlens.session.prepare``).
"""

from __future__ import annotations

import calendar
from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = timezone.utc


def as_utc(moment: datetime) -> datetime:
    """A timezone-aware instant in UTC; naive values are read as UTC."""
    if moment.tzinfo is None:
        return moment.replace(tzinfo=UTC)
    return moment.astimezone(UTC)


def first_partition_on_or_after(bound: datetime) -> date:
    """Smallest ingestion date whose 00:00 UTC start is at or after ``bound``.

    A partition is kept when its *start* is inside the window, so at 22:00 a
    two-day bound keeps the day before yesterday's partition out. Comparing
    the date column with this literal keeps the predicate a plain pushed (or
    partition) filter.
    """
    bound = as_utc(bound)
    day = bound.date()
    if datetime.combine(day, time(), UTC) < bound:
        day += timedelta(days=1)
    return day


def window_start_date(as_of: datetime, lookback_days: int) -> date:
    """First partition date of a ``lookback_days`` x 24 h window before ``as_of``."""
    return first_partition_on_or_after(as_utc(as_of) - timedelta(days=lookback_days))


def local_month(as_of: datetime, tz: str) -> str:
    """The ``yyyyMM`` invoice month that ``as_of`` falls in, in zone ``tz``."""
    return as_utc(as_of).astimezone(ZoneInfo(tz)).strftime("%Y%m")


def previous_month(invoice_month: str) -> str:
    """The ``yyyyMM`` month before: 202601 gives 202512."""
    return (datetime.strptime(invoice_month, "%Y%m") - timedelta(days=1)).strftime("%Y%m")


def month_progress(as_of: datetime, tz: str) -> float:
    """Share of the local month elapsed; the current day counts in full."""
    local = as_utc(as_of).astimezone(ZoneInfo(tz))
    return local.day / calendar.monthrange(local.year, local.month)[1]


def local_report_moment(day: date, tz: str, at: time = time(9, 0)) -> datetime:
    """The UTC instant of local wall-clock ``at`` on ``day`` in ``tz``."""
    return datetime.combine(day, at, ZoneInfo(tz)).astimezone(UTC)


def local_date(ts: Column, tz: str) -> Column:
    """Local calendar date of a UTC instant."""
    return F.to_date(F.from_utc_timestamp(ts, tz))


def local_day_text(ts: Column, tz: str) -> Column:
    """Local calendar date of a UTC instant as ``yyyy-MM-dd``."""
    return F.date_format(F.from_utc_timestamp(ts, tz), "yyyy-MM-dd")


def month_start(invoice_month: Column) -> Column:
    """First day of a ``yyyyMM`` month, NULL when the text is not a month."""
    return F.to_date(F.try_to_timestamp(F.concat(invoice_month, F.lit("01")), F.lit("yyyyMMdd")))


def shift_month(invoice_month: Column, months: int) -> Column:
    """``yyyyMM`` arithmetic: 202612 shifted by +1 is 202701."""
    return F.date_format(F.add_months(month_start(invoice_month), months), "yyyyMM")


def hours_between(later: Column, earlier: Column) -> Column:
    """Signed difference of two instants in hours, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)
