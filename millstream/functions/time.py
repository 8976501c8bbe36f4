"""Time arithmetic that never depends on the session time zone.

Every date, hour and weekday in this library is a UTC calendar value.  Spark's
``to_date``/``date_trunc`` follow ``spark.sql.session.timeZone``, so these
helpers work on epoch microseconds instead and stay correct whatever zone the
caller's session uses.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc(text: str) -> datetime:
    """Parse ``yyyy-MM-dd[ HH:mm:ss]`` as a UTC instant (a timezone-aware datetime)."""
    fmt = "%Y-%m-%d %H:%M:%S" if " " in text else "%Y-%m-%d"
    return datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)


def utc_lit(text: str) -> Column:
    """A timestamp literal for a UTC wall-clock time."""
    return F.lit(utc(text))


def floor_to(ts, seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` since the epoch (UTC)."""
    step = seconds * MICROS_PER_SECOND
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    us = F.unix_micros(_col(ts))
    days = (us - F.pmod(us, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def iso_weekday(ts) -> Column:
    """ISO weekday of the UTC date of ``ts``: Monday = 1 to Sunday = 7.

    Day 0 of the Unix calendar (1970-01-01) was a Thursday, ISO weekday 4.
    """
    return (F.pmod(F.unix_date(utc_date(ts)) + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds as a double, microseconds kept."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))


def utc_text(ts) -> Column:
    """Render a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, dropping the fraction."""
    return F.get_json_object(
        F.to_json(F.struct(_col(ts).alias("t")), {"timestampFormat": "yyyy-MM-dd HH:mm:ss", "timeZone": "UTC"}),
        "$.t",
    )


def seconds_of(duration: str) -> int:
    """Seconds of a duration such as ``"30 seconds"`` or ``"1 day"``."""
    n, unit = duration.split()
    return int(n) * {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
