"""Date and time expressions that do not depend on the session time zone.

Run dates are plain ``datetime.date`` values turned into literals, so date
bounds fold to constants and reach the Parquet scan as pushed filters.
Event times are instants; their UTC day and hour are derived from epoch
microseconds rather than from ``to_date``, which follows the session zone.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def days_before(as_of: date, days: int) -> date:
    return as_of - timedelta(days=days)


def age_days_at_most(day: Column | str, as_of: date, days: int) -> Column:
    """``as_of - day <= days``: true for the last ``days + 1`` days and any later day."""
    day = F.col(day) if isinstance(day, str) else day
    return day > F.lit(days_before(as_of, days + 1))


def utc_day_index(ts: Column | str) -> Column:
    """Whole days since 1970-01-01 of an instant, in UTC."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(utc_day_index(ts))


def utc_hour_start(ts: Column | str) -> Column:
    """The start of the UTC hour holding an instant."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def end_of_utc_day_plus(ts: Column | str, days: int) -> Column:
    """Epoch microseconds of the end of the UTC day of ``ts``, plus ``days`` days."""
    return (utc_day_index(ts).cast("long") + F.lit(1 + days)) * F.lit(MICROS_PER_DAY)


def end_of_utc_hour_plus(ts: Column | str, hours: int) -> Column:
    """Epoch microseconds of the end of the UTC hour of ``ts``, plus ``hours`` hours."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)) + F.lit((1 + hours) * MICROS_PER_HOUR)


def arrived_after(received_ts: Column | str, limit_micros: Column) -> Column:
    """True when an arrival time lies strictly after a limit given in epoch microseconds."""
    received_ts = F.col(received_ts) if isinstance(received_ts, str) else received_ts
    return F.unix_micros(received_ts) > limit_micros
