"""Time bucketing in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_time(c, micros: int) -> Column:
    """Truncate a timestamp to a multiple of ``micros`` since the epoch (UTC)."""
    us = F.unix_micros(_col(c))
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))


def hour_start(c) -> Column:
    """The UTC hour a timestamp falls in."""
    return floor_time(c, MICROS_PER_HOUR)


def utc_date(c) -> Column:
    """The UTC calendar date of a timestamp."""
    us = F.unix_micros(_col(c))
    days = F.floor(us / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds, as double (microsecond exact)."""
    return ((F.unix_micros(_col(later)) - F.unix_micros(_col(earlier)))
            / F.lit(float(MICROS_PER_SECOND)))


_ISO_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def parse_utc_iso(text) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.ffffff]`` (no zone) as a UTC timestamp.

    Null unless the text has exactly that form and names a real date-time
    (no 30 February, no hour 24). The zone is appended to the text before
    parsing, so the session time zone plays no part.
    """
    t = _col(text)
    ts = F.try_to_timestamp(F.concat(t, F.lit("Z")),
                            F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))
    return F.when(t.rlike(_ISO_TEXT), ts)


def format_utc_iso(c) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss.ffffff`` in UTC (all six digits)."""
    us = F.unix_micros(_col(c))
    tod = F.pmod(us, F.lit(MICROS_PER_DAY))

    def two(v):
        return F.lpad(v.cast("string"), 2, "0")

    hours = F.floor(tod / MICROS_PER_HOUR)
    minutes = F.pmod(F.floor(tod / (60 * MICROS_PER_SECOND)), F.lit(60))
    seconds = F.pmod(F.floor(tod / MICROS_PER_SECOND), F.lit(60))
    fraction = F.lpad(F.pmod(tod, F.lit(MICROS_PER_SECOND)).cast("string"), 6, "0")
    return F.concat(F.date_format(utc_date(c), "yyyy-MM-dd"), F.lit("T"), two(hours),
                    F.lit(":"), two(minutes), F.lit(":"), two(seconds), F.lit("."), fraction)
