"""Time helpers: instants, UTC day/hour/week keys and named report ranges.

All bounds are computed on the driver from plain parameters (an ``as_of``
instant replaces "now"), then enter plans as literals so Catalyst can fold
them and push them to the scan.  Literals are built from epoch microseconds,
which makes them independent of the session time zone.
"""

from __future__ import annotations

import calendar
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = timezone.utc
MICROS = 1_000_000
DAY = timedelta(days=1)

InstantLike = datetime | date | str


def instant(value: InstantLike) -> datetime:
    """A timezone-aware UTC datetime from a datetime, date or ISO text.

    Naive values are read as UTC.
    """
    if isinstance(value, str):
        text = value.strip().replace("Z", "+00:00")
        value = datetime.fromisoformat(text)
    if isinstance(value, datetime):
        return value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day, tzinfo=UTC)
    raise TypeError(f"not an instant: {value!r}")


def as_date(value: InstantLike) -> date:
    """The UTC calendar date of an instant, or the date itself."""
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    return instant(value).date()


def epoch_micros(value: InstantLike) -> int:
    t = instant(value)
    delta = t - datetime(1970, 1, 1, tzinfo=UTC)
    return (delta.days * 86_400 + delta.seconds) * MICROS + delta.microseconds


def ts_lit(value: InstantLike) -> Column:
    """A timestamp literal that means the same instant in any session zone."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def date_lit(value: InstantLike) -> Column:
    return F.lit(as_date(value))


def ts_from_epoch_seconds(col: Column) -> Column:
    """Epoch seconds (double, up to 6 decimals) to a timestamp truncated to ms.

    The double is first rounded to whole microseconds, which recovers the
    decimal value it was written as, then truncated to milliseconds.  This
    avoids binary floating point pushing e.g. ``.924`` down to ``.923``.
    """
    in_range = col.between(-62_135_596_800, 253_402_300_799)      # years 1 to 9999; others give null
    micros = F.when(in_range, F.round(col * F.lit(1_000_000.0))).try_cast("long")
    millis = F.floor(micros / F.lit(1000)).cast("long")
    return F.timestamp_millis(millis)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp (the session is pinned to UTC)."""
    return F.to_date(ts)


def utc_hour(ts: Column) -> Column:
    return F.hour(ts)


def week_start(ts_or_date: Column) -> Column:
    """Monday of the ISO week containing the value, as a date."""
    return F.to_date(F.date_trunc("week", ts_or_date))


def month_key(ts: Column) -> Column:
    """Calendar month as 'YYYY-MM'."""
    return F.date_format(ts, "yyyy-MM")


def micros_between(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def ceil_seconds(micros: Column) -> Column:
    """Whole seconds, rounded up, of a non-negative microsecond span."""
    return F.floor((micros + F.lit(MICROS - 1)) / F.lit(MICROS)).cast("long")


def add_months_clamped(t: datetime, months: int) -> datetime:
    """Shift by calendar months, clamping the day to the target month's end."""
    y, m = divmod(t.month - 1 + months, 12)
    year, month = t.year + y, m + 1
    day = min(t.day, calendar.monthrange(year, month)[1])
    return t.replace(year=year, month=month, day=day)


@dataclass(frozen=True)
class TimeRange:
    """A time range for report filters.

    ``start``/``end`` of ``None`` leave that side open.  ``end_inclusive``
    selects ``[start, end]`` versus ``[start, end)``.  ``from_signup`` marks
    the ``all_years`` range, whose start is each user's account creation and
    needs a join to the users table (see ``heartbeats_in_range``).
    """

    start: datetime | None = None
    end: datetime | None = None
    end_inclusive: bool = True
    from_signup: bool = False
    name: str | None = None

    @staticmethod
    def everything() -> "TimeRange":
        return TimeRange(None, None, True, name="all")

    @staticmethod
    def between(start: InstantLike | None, end: InstantLike | None,
                end_inclusive: bool = True) -> "TimeRange":
        return TimeRange(
            instant(start) if start is not None else None,
            instant(end) if end is not None else None,
            end_inclusive,
        )

    @staticmethod
    def dates(first: InstantLike, last: InstantLike) -> "TimeRange":
        """Whole UTC days from ``first`` through ``last`` inclusive."""
        return TimeRange(instant(as_date(first)), instant(as_date(last)) + DAY, False)

    def contains(self, ts: Column) -> Column:
        cond = F.lit(True)
        if self.start is not None:
            cond = cond & (ts >= ts_lit(self.start))
        if self.end is not None:
            cond = cond & ((ts <= ts_lit(self.end)) if self.end_inclusive else (ts < ts_lit(self.end)))
        return cond

    def contains_date(self, day: Column) -> Column:
        """A calendar-day row is in range when its UTC midnight is."""
        return self.contains(F.to_timestamp(day))

    def epoch_bounds(self, margin_seconds: float = 0.0) -> tuple[float | None, float | None]:
        """Loose epoch-second bounds, widened by ``margin_seconds`` on both sides.

        Used to prune raw ``time`` at the Parquet scan before exact filtering.
        """
        lo = None if self.start is None else epoch_micros(self.start) / MICROS - 1.0 - margin_seconds
        hi = None if self.end is None else epoch_micros(self.end) / MICROS + 1.0 + margin_seconds
        return lo, hi

    def length(self) -> timedelta | None:
        if self.start is None or self.end is None:
            return None
        return self.end - self.start

    def whole_days(self) -> int | None:
        """Ceil of the range length in days."""
        length = self.length()
        if length is None:
            return None
        secs = length.total_seconds()
        return int(-(-secs // 86_400))

    def previous(self) -> "TimeRange":
        """The preceding range of equal length, ``[start - length, start)``."""
        length = self.length()
        if length is None:
            raise ValueError("an open range has no previous period")
        return TimeRange(self.start - length, self.start, False, name=f"before {self.name}")

    def half_open(self) -> "TimeRange":
        return replace(self, end_inclusive=False)


_RANGE_ALIASES = {"30_days": "last_30_days", "90_days": "last_90_days", "1_year": "last_year"}


def named_range(name: str, as_of: InstantLike) -> TimeRange:
    """Resolve a report range name relative to ``as_of``; all are inclusive.

    Names: today, last_24_hours, last_7_days, last_30_days (30_days),
    last_90_days (90_days), last_6_months, last_year (1_year), this_week (from
    Sunday 00:00), this_month, a year such as 2024 (its whole days, wherever
    ``as_of`` is), all_years (from each user's sign-up).  Unknown
    names raise ``ValueError``.
    """
    key = _RANGE_ALIASES.get(name, name)
    now = instant(as_of)
    midnight = datetime(now.year, now.month, now.day, tzinfo=UTC)
    if key.isdigit() and len(key) == 4:
        return calendar_year(int(key))
    if key == "today":
        start = midnight
    elif key == "last_24_hours":
        start = now - timedelta(hours=24)
    elif key == "last_7_days":
        start = now - timedelta(days=7)
    elif key == "last_30_days":
        start = now - timedelta(days=30)
    elif key == "last_90_days":
        start = now - timedelta(days=90)
    elif key == "last_6_months":
        start = add_months_clamped(now, -6)
    elif key == "last_year":
        start = add_months_clamped(now, -12)
    elif key == "this_week":
        # Python weekday(): Monday = 0 ... Sunday = 6; weeks here start on Sunday.
        start = midnight - timedelta(days=(now.weekday() + 1) % 7)
    elif key == "this_month":
        start = midnight.replace(day=1)
    elif key == "all_years":
        return TimeRange(None, now, True, from_signup=True, name=name)
    else:
        raise ValueError(f"unknown range name: {name!r}")
    return TimeRange(start, now, True, name=name)


def day_start(at: datetime) -> datetime:
    """Midnight (UTC) of an instant's day."""
    return at.replace(hour=0, minute=0, second=0, microsecond=0)


def calendar_year(year: int) -> TimeRange:
    """All days of a year."""
    return TimeRange.dates(f"{year}-01-01", f"{year}-12-31")


def trailing(as_of: InstantLike, days: float) -> TimeRange:
    """``[as_of - days, as_of]`` inclusive."""
    now = instant(as_of)
    return TimeRange(now - timedelta(days=days), now, True, name=f"last {days} days")
