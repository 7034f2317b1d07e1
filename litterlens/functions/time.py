"""Time helpers. Every job that reads the clock takes an explicit ``as_of``."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIODS = {"24h": timedelta(hours=24), "week": timedelta(days=7), "month": timedelta(days=30)}


def as_utc(as_of: str | datetime | None, default: str) -> datetime:
    """Parse ``as_of`` (ISO text or datetime) to an aware UTC datetime."""
    value = default if as_of is None else as_of
    if isinstance(value, str):
        value = datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def ts_lit(moment: datetime) -> Column:
    """A timestamp literal for an aware datetime (independent of the session zone)."""
    return F.lit(moment).cast("timestamp")


def period_cutoff(as_of: datetime, period: str | None) -> datetime | None:
    """Lower bound of a recent period, or None when the period keeps everything."""
    span = PERIODS.get(period) if isinstance(period, str) else None
    return None if span is None else as_of - span


def utc_date(col: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(col) if isinstance(col, str) else col
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def utc_text(col: Column | str, pattern: str) -> Column:
    """A timestamp rendered as UTC wall-clock text."""
    ts = F.col(col) if isinstance(col, str) else col
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), pattern)


def utc_day_bounds(as_of: datetime) -> tuple[datetime, datetime]:
    """Start of ``as_of``'s UTC calendar day and of the next one."""
    start = datetime.combine(as_of.date(), datetime.min.time(), tzinfo=timezone.utc)
    return start, start + timedelta(days=1)
