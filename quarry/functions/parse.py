"""Lenient parsing of numbers and timestamps: failures become NULL, never errors.

Every parser accepts a column of any type. Numeric and timestamp columns pass
through (floating NaN becomes NULL); text is guarded by a pattern before the cast,
because Spark's casts accept forms such as '1d' or '2025' that must be rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number: optional sign, digits with optional fraction or a fraction
# alone, optional exponent; ASCII digits only.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# ISO date, optionally followed by ' ' or 'T' and HH:MM[:SS[.fraction]].
ISO_DATETIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$"
)

# ISO date, optionally followed by ' ' or 'T' and HH:MM:SS.
DATE_OR_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$"

_WS = r"[\s\x{1c}-\x{1f}]"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, rf"(?U)^{_WS}+|{_WS}+\z", "")


def is_floating(dt: T.DataType) -> bool:
    return isinstance(dt, (T.FloatType, T.DoubleType))


def raw_missing(c: Column, dt: T.DataType) -> Column:
    """True when the raw value is NULL or a floating NaN."""
    if is_floating(dt):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def text_to_double(c: Column) -> Column:
    """Parse text as a decimal number after stripping white space; else NULL."""
    s = _strip(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def to_double(c: Column, dt: T.DataType) -> Column:
    """Numeric value of a column of any type as a double; NaN and failures are NULL."""
    if isinstance(dt, T.StringType):
        return text_to_double(c)
    if is_floating(dt):
        return F.nanvl(c.cast("double"), F.lit(None).cast("double"))
    if isinstance(dt, (T.NumericType, T.BooleanType)):
        return c.cast("double")
    return F.lit(None).cast("double")


def text_to_timestamp(c: Column, pattern: str = ISO_DATETIME_PATTERN) -> Column:
    """Parse stripped text of an accepted form as a wall-clock timestamp; else NULL.

    The cast rejects impossible calendar values such as '2025-02-30' or hour 24.
    """
    s = _strip(c)
    return F.when(s.rlike(pattern), s.try_cast("timestamp_ntz"))


def to_timestamp(c: Column, dt: T.DataType, pattern: str = ISO_DATETIME_PATTERN) -> Column:
    """Wall-clock timestamp of a column of any type; failures are NULL."""
    if isinstance(dt, T.TimestampNTZType):
        return c
    if isinstance(dt, T.TimestampType):
        return c.cast("timestamp_ntz")
    if isinstance(dt, T.DateType):
        return c.cast("timestamp_ntz")
    if isinstance(dt, T.StringType):
        return text_to_timestamp(c, pattern)
    return F.lit(None).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from one timestamp to another, whatever the session's time zone.

    Subtracting wall-clock timestamps knows no daylight saving; ``timestamp_diff`` does.
    """
    seconds = (end - start).cast(T.DayTimeIntervalType(3, 3)).cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("long")
