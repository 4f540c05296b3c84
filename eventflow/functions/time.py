"""Time arithmetic on local date-times (``timestamp_ntz``) that ignores the session zone.

``date_trunc`` and ``window`` go through the session time zone; counting microseconds from
a fixed local epoch does not, so a day with a clock change still has 24 equal hours.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE



def epoch() -> Column:
    """1970-01-01 00:00 as a local date-time."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def micros_since_epoch(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", epoch(), ts)


def as_micros(ts: Column, dtype: T.DataType) -> Column:
    """A timestamp of either kind as microseconds since 1970."""
    return micros_since_epoch(ts) if isinstance(dtype, T.TimestampNTZType) else F.unix_micros(ts)


def from_micros(micros: int, dtype: T.DataType) -> Column:
    """The constant timestamp of a number of microseconds since 1970, in no need of a time zone."""
    if isinstance(dtype, T.TimestampNTZType):
        return F.timestamp_add("MICROSECOND", F.lit(micros), epoch())
    return F.timestamp_micros(F.lit(micros))


def floor_to(ts: Column, unit_us: int) -> Column:
    """``ts`` truncated to a whole multiple of ``unit_us`` microseconds."""
    us = micros_since_epoch(ts)
    return F.timestamp_add("MICROSECOND", us - F.pmod(us, F.lit(unit_us)), epoch())


def ceil_to(ts: Column, unit_us: int) -> Column:
    """``ts`` rounded up to a whole multiple of ``unit_us`` microseconds."""
    us = micros_since_epoch(ts)
    rem = F.pmod(us, F.lit(unit_us))
    return F.timestamp_add("MICROSECOND", F.when(rem == 0, us).otherwise(us - rem + unit_us),
                           epoch())


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, with microsecond fraction."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(float(SECOND))
