"""Calendar parts of an instant in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall_clock(ts) -> Column:
    """The UTC date and time of an instant, to the second, as a timestamp without time zone.

    It is counted from the epoch.  Shifting a timestamp by the session's time zone would merge the two
    hours around a clock change.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    none = F.lit(0)
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")) + F.make_dt_interval(none, none, none, F.unix_seconds(t))


def _utc_text(ts) -> Column:
    """yyyy-MM-dd HH:mm:ss in UTC."""
    return utc_wall_clock(ts).cast("string")


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant."""
    return utc_wall_clock(ts).cast("date")


def utc_hour(ts) -> Column:
    """The UTC hour of day (0-23) of an instant."""
    return F.hour(utc_wall_clock(ts))


def utc_month(ts) -> Column:
    """The UTC month of an instant as 'yyyy-MM'."""
    return utc_period(ts, "month")


# Partition granularities for keyed tables: how much of yyyy-MM-dd-HH each one keeps.
GRANULARITY_LENGTHS = {"month": 7, "day": 10, "hour": 13}


def utc_period(ts, granularity: str = "month") -> Column:
    """The UTC month, day or hour of an instant, as text that sorts as time."""
    return F.translate(F.substring(_utc_text(ts), 1, GRANULARITY_LENGTHS[granularity]), " ", "-")
