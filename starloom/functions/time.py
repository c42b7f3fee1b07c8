"""Epoch-millisecond event times and their UTC calendar parts.

All parts are computed from the epoch value by integer arithmetic and ``DATE`` functions,
which do not read the session time zone, so results are UTC whatever the session is set to.
Every expression is a built-in Catalyst expression and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def millis_to_seconds(ts_ms: str | Column) -> Column:
    """Fractional epoch seconds: ``ts / 1000`` as a double."""
    return _col(ts_ms) / F.lit(1000)


def whole_seconds(ts_ms: str | Column) -> Column:
    """Epoch seconds with the fraction cut toward zero (-500 ms is second 0)."""
    return millis_to_seconds(ts_ms).cast("long")


def utc_date(ts_ms: str | Column) -> Column:
    """The UTC calendar date of the (truncated) second."""
    return F.date_from_unix_date(F.floor(whole_seconds(ts_ms) / SECONDS_PER_DAY).cast("int"))


def _second_of_day(ts_ms: str | Column) -> Column:
    return F.pmod(whole_seconds(ts_ms), F.lit(SECONDS_PER_DAY))


def utc_hour(ts_ms: str | Column) -> Column:
    return F.floor(_second_of_day(ts_ms) / 3600).cast("int")


def start_time_text(ts_ms: str | Column) -> Column:
    """The moment as ``yyyy-MM-dd HH:mm:ss`` text in UTC; milliseconds are dropped, not rounded."""
    sod = _second_of_day(ts_ms)

    def two(x: Column) -> Column:
        return F.lpad(x.cast("int").cast("string"), 2, "0")

    return F.concat(
        F.date_format(utc_date(ts_ms), "yyyy-MM-dd"), F.lit(" "),
        two(F.floor(sod / 3600)), F.lit(":"),
        two(F.floor(F.pmod(sod, F.lit(3600)) / 60)), F.lit(":"),
        two(F.pmod(sod, F.lit(60))),
    )


def calendar_parts(ts_ms: str | Column) -> dict[str, Column]:
    """start_time and its calendar parts: calendar year, month, ISO week, day of week with
    Sunday 1 to Saturday 7, day of month and hour, all in UTC."""
    date = utc_date(ts_ms)
    return {
        "start_time": start_time_text(ts_ms),
        "year": F.year(date),
        "month": F.month(date),
        "week": F.weekofyear(date),
        "weekday": F.dayofweek(date),
        "day": F.dayofmonth(date),
        "hour": utc_hour(ts_ms),
    }


def year_month(ts_ms: str | Column) -> dict[str, Column]:
    date = utc_date(ts_ms)
    return {"year": F.year(date), "month": F.month(date)}
