"""Shared column expressions for visit measures.

Durations are kept as exact integer microseconds, summed as decimals (a 64-bit
sum overflows at about 850 million three-hour visits in one group) and divided
only once, when a figure is rounded for output, so results do not depend on
floating-point summation order across partitions. All calendar functions work on
TIMESTAMP_NTZ values and do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

US_PER_MINUTE = 60_000_000
US_PER_HOUR = 3_600_000_000

# English weekday names, Sunday first, as dayofweek() numbers them.
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

CLOCK_IN = "clock_in_actual_datetime"
CLOCK_OUT = "clock_out_actual_datetime"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_us(start: str | Column, end: str | Column) -> Column:
    """Signed microseconds from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def exact_sum(us: str | Column) -> Column:
    """Sum of 64-bit microseconds, or of such sums, that no number of rows overflows."""
    return F.sum(col(us).cast("decimal(28,0)")).cast("decimal(28,0)")


def instant(moment: dt.datetime) -> Column:
    """A fixed wall-clock time, whatever time zone the Python process runs in."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def actual_us() -> Column:
    """Clock-out minus clock-in; NULL unless both clock times are present."""
    return elapsed_us(CLOCK_IN, CLOCK_OUT)


def scheduled_us() -> Column:
    return elapsed_us("start_datetime", "end_datetime")


def is_clocked() -> Column:
    return F.col(CLOCK_IN).isNotNull() & F.col(CLOCK_OUT).isNotNull()


def is_valid() -> Column:
    """Both clock times present and clock-in strictly before clock-out."""
    return is_clocked() & (F.col(CLOCK_IN) < F.col(CLOCK_OUT))


def clock_class() -> Column:
    return (
        F.when(~is_clocked(), F.lit("missing"))
        .when(F.col(CLOCK_IN) >= F.col(CLOCK_OUT), F.lit("inconsistent"))
        .otherwise(F.lit("valid"))
    )


def is_missed() -> Column:
    return F.col(CLOCK_IN).isNull()


def is_late(minutes: int = 30) -> Column:
    """Clock-in strictly later than the scheduled start plus ``minutes``; NULL-safe false."""
    late = F.col(CLOCK_IN) > F.col("start_datetime") + F.make_dt_interval(mins=F.lit(minutes))
    return F.coalesce(late, F.lit(False))


def is_cancelled() -> Column:
    return F.coalesce(F.col("status").isin(0, -1), F.lit(False))


def worked_us() -> Column:
    """Clocked microseconds of a visit, negatives included; 0 when not clocked."""
    return F.coalesce(actual_us(), F.lit(0).cast("long"))


def week_start(ts: str | Column = "start_datetime") -> Column:
    """Monday 00:00 of the week of ``ts``, as TIMESTAMP_NTZ."""
    d = F.to_date(col(ts))
    monday = F.date_sub(d, (F.dayofweek(d) + 5) % 7)
    return monday.cast("timestamp_ntz")


def month_start(ts: str | Column = "start_datetime") -> Column:
    return F.trunc(F.to_date(col(ts)), "month")


def day_name(ts: str | Column = "start_datetime") -> Column:
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return F.element_at(names, F.dayofweek(F.to_date(col(ts))))


def time_period(ts: str | Column = "start_datetime") -> Column:
    h = F.hour(col(ts))
    return (
        F.when(h.between(6, 11), F.lit("Morning (6-11)"))
        .when(h.between(12, 17), F.lit("Afternoon (12-17)"))
        .when(h.between(18, 22), F.lit("Evening (18-22)"))
        .otherwise(F.lit("Night/Early (23-5)"))
    )


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """First name, a space and last name; NULL when either part is NULL."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def round_ratio(num: str | Column, den: str | Column, places: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``places``, computed exactly.

    Both inputs are integers. The quotient is formed with exact decimal
    integer division, ``sign(n) * floor((2*10^p*|n| + d) / (2*d)) / 10^p``, so
    no intermediate rounding can move a result across a half. NULL when the
    denominator is 0 or NULL.
    """
    n = col(num).cast("decimal(38,0)")
    d = col(den).cast("decimal(38,0)")
    scale = 10**places
    a = F.abs(n) * F.lit(2 * scale) + d
    b = d * F.lit(2)
    q = ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")
    value = (F.signum(n).cast("decimal(38,0)") * q).cast("double") / F.lit(float(scale))
    return F.when(d != 0, value)


def percent(count: str | Column, total: str | Column) -> Column:
    """``100 * count / total`` rounded half away from zero to two places."""
    return round_ratio(col(count) * F.lit(100), total)


def us_to_minutes_2(us: str | Column) -> Column:
    return round_ratio(us, F.lit(US_PER_MINUTE))


def us_to_hours_2(us: str | Column) -> Column:
    return round_ratio(us, F.lit(US_PER_HOUR))


def us_to_minutes(us: str | Column) -> Column:
    """Unrounded fractional minutes."""
    return col(us).cast("double") / F.lit(float(US_PER_MINUTE))


def us_to_hours(us: str | Column) -> Column:
    return col(us).cast("double") / F.lit(float(US_PER_HOUR))
