"""UTC calendar parts of timestamps, independent of the session time zone.

Spark's ``year``, ``to_date`` and timestamp literals follow
``spark.sql.session.timeZone``; the review site's periods are UTC calendar
days, months and years whatever the session says.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(c: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(_col(c)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_year(c: str | Column) -> Column:
    """The UTC calendar year of a timestamp."""
    return F.year(utc_date(c))


def utc_month(c: str | Column) -> Column:
    """First day of the UTC calendar month."""
    return F.trunc(utc_date(c), "month")


def utc_micros(moment: str) -> int:
    """Microseconds since the epoch of an ISO date or date-time read as UTC."""
    parsed = dt.datetime.fromisoformat(moment)
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=dt.timezone.utc)
    return int(parsed.timestamp() * 1_000_000)


def before(c: str | Column, moment: str) -> Column:
    """Timestamp strictly before ``moment`` (ISO text, UTC when no offset is given)."""
    return F.unix_micros(_col(c)) < F.lit(utc_micros(moment))
