"""Column helpers: month keys, exact decimal means and rates, ages, bands.

Everything here is a Catalyst expression, so it stays inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Working precision of exact means: 18 decimal places keep the final half-up
# rounding to cents exact for any realistic group size.
_WORK = "decimal(38,18)"
_OUT = "decimal(38,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value) -> Column:
    """A timestamp-without-time-zone literal that no session time zone can shift.

    ``F.lit(datetime)`` makes a zoned timestamp, and casting it to
    ``timestamp_ntz`` moves it by the session's offset; going through text does not.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def month_start(ts: str | Column) -> Column:
    """First instant of the month of a timestamp without time zone.

    Truncates through a date so that the session time zone never shifts it.
    """
    return F.trunc(F.to_date(col(ts)), "month").cast("timestamp_ntz")


def round2(x: Column) -> Column:
    """Round half-up to 2 places as decimal(38,2)."""
    return F.round(x, 2).cast(_OUT)


def exact_mean(c: str | Column) -> Column:
    """Mean over non-null values, computed in decimal and rounded half-up to 2 places.

    Spark's decimal ``avg`` rounds to 6 places before any final rounding, and an
    integer ``avg`` is a double; a decimal ``sum / count`` avoids both.
    """
    x = col(c)
    return round2(F.try_divide(F.sum(x).cast(_WORK), F.count(x)))


def exact_mean_of(total: Column, count: Column) -> Column:
    """Half-up 2-place mean from a pre-aggregated sum and count."""
    return round2(F.try_divide(total.cast(_WORK), count))


def pct(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` in decimal, half-up to 2 places; null when whole is 0."""
    return round2(F.try_divide((part * F.lit(100)).cast(_WORK), whole))


def whole_years(birth: str | Column, on_date: Column) -> Column:
    """Completed years from a birth date to ``on_date`` (a leap-day birth ages on March 1)."""
    b = col(birth)
    before_birthday = (F.month(on_date) < F.month(b)) | (
        (F.month(on_date) == F.month(b)) & (F.dayofmonth(on_date) < F.dayofmonth(b)))
    return (F.year(on_date) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def band(x: str | Column, width: int) -> Column:
    """Lower bound of the ``width``-wide band holding ``x``: ``width * floor(x / width)``."""
    return (F.floor(col(x) / F.lit(width)) * F.lit(width)).cast("int")


def differs(a: Column, b: Column) -> Column:
    """Null-safe inequality: null equals null, null against a value differs."""
    return ~a.eqNullSafe(b)


def any_differs(pairs) -> Column:
    out = F.lit(False)
    for a, b in pairs:
        out = out | differs(a, b)
    return out


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Exact elapsed microseconds from ``start`` to ``end`` (timestamps without zone)."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def seconds_decimal(micros: Column) -> Column:
    """Elapsed seconds as an exact decimal."""
    return (micros.cast("decimal(38,0)") / F.lit(1_000_000)).cast("decimal(38,6)")


def floor_days(micros: Column) -> Column:
    """Whole days in a span of microseconds, rounding toward minus infinity (exact)."""
    return F.floor(micros.cast("decimal(38,0)") / F.lit(86_400_000_000)).cast("long")
