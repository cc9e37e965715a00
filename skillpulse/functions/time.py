"""Date and instant literals that do not depend on the Python process's time zone.

Strings are read by Spark in the session zone (UTC under the default settings); aware
datetimes are converted to UTC first; naive datetimes are taken as UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> Column:
    """A DATE column from a date, an ISO string or a column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value[:10])
    return F.lit(value)


def as_instant(value) -> Column:
    """A TIMESTAMP column from a datetime, a date (midnight), an ISO string or a column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.to_timestamp(F.lit(text))


def minus_days(instant: Column, days: int) -> Column:
    """An instant ``days`` whole days earlier (exact 24-hour days)."""
    return instant - F.make_dt_interval(F.lit(days))
