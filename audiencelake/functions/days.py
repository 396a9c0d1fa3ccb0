"""Days as integers: UTC days since 1970-01-01, and look-back cut-offs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_day(ts: Column) -> Column:
    """UTC epoch day of a timestamp column (the session time zone should be UTC)."""
    return F.unix_date(F.to_date(ts))


def today_epoch_day(now: _dt.datetime | None = None) -> int:
    """Today's UTC epoch day on the driver clock; jobs take it only as a default."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return (now.astimezone(_dt.timezone.utc).date() - _dt.date(1970, 1, 1)).days


def cutoff(as_of_day: int, days: int) -> int:
    """First day inside a look-back of ``days`` before ``as_of_day`` (inclusive cut-off)."""
    return as_of_day - days
