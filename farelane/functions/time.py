"""Time features of a trip, computed on zone-less wall-clock values.

All three are native Spark expressions, so they stay inside whole-stage
code generation. Zoned ``timestamp`` inputs are first turned into the
wall-clock value they show in the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType


def wall_clock(col: Column | str, dtype: DataType | None = None) -> Column:
    """The column as ``timestamp_ntz``; a zoned timestamp keeps its displayed value."""
    c = F.col(col) if isinstance(col, str) else col
    if dtype is None or isinstance(dtype, TimestampNTZType):
        return c
    if isinstance(dtype, TimestampType):
        return c.cast("timestamp_ntz")
    raise TypeError(f"expected a timestamp, got {dtype.simpleString()}")


def weekday(ts: Column | str) -> Column:
    """Day of week, Monday 0 to Sunday 6 (Spark's ``dayofweek`` starts Sunday at 1)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.weekday(c).cast("int")


def hour(ts: Column | str) -> Column:
    """Hour of day, 0 to 23, of the stored wall-clock value."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.hour(c).cast("int")


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Signed, fractional minutes from ``start`` to ``end``.

    The difference of two ``timestamp_ntz`` values is a day-time interval
    that no time zone or clock change touches; it is read as exact seconds
    with microseconds (``decimal(24,6)``) before the division by 60.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    seconds = (e - s).cast("interval second").cast("decimal(24,6)").cast("double")
    return seconds / F.lit(60.0)


def present(c: Column | str) -> Column:
    """True when a numeric value is neither null nor NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.isnan(col)


def nan_to_null(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))
