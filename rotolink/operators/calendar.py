"""The scoring calendar: dates mapped to day periods and weeks.

It has one row per season date and is validated before use.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERIOD_TYPES = ("day", "week")


class CalendarError(ValueError):
    """The calendar violates one of its rules."""


def calendar_violations(cal: DataFrame) -> DataFrame:
    """One row of rule checks over the whole calendar."""
    w = Window.orderBy("cal_date")
    ordered = cal.select(
        "cal_date",
        "day_period",
        "week_period",
        (F.col("day_period") < F.lag("day_period").over(w)).alias("day_back"),
        (F.col("week_period") < F.lag("week_period").over(w)).alias("week_back"),
    )
    spans = (
        cal.groupBy("day_period")
        .agg(F.countDistinct("week_period").alias("weeks"))
        .agg(F.count_if(F.col("weeks") > 1).alias("split_day_periods"))
    )
    checks = ordered.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("cal_date").alias("dated_rows"),
        F.countDistinct("cal_date").alias("dates"),
        F.count_if(
            F.col("cal_date").isNull() | F.col("day_period").isNull() | F.col("week_period").isNull()
        ).alias("null_rows"),
        F.count_if(F.col("day_back") | F.col("week_back")).alias("decreases"),
    )
    return checks.crossJoin(spans)


def validate_calendar(cal: DataFrame) -> DataFrame:
    """Return the calendar's columns, or raise ``CalendarError``.

    Rejected when a date repeats, a column is NULL, a period number decreases
    as the date increases, or one day period spans two weeks.
    """
    c = calendar_violations(cal).first()
    problems = []
    if c["dated_rows"] != c["dates"]:
        problems.append(f"{c['dated_rows'] - c['dates']} repeated dates")
    if c["null_rows"]:
        problems.append(f"{c['null_rows']} rows with NULL columns")
    if c["decreases"]:
        problems.append(f"{c['decreases']} period numbers decrease as the date increases")
    if c["split_day_periods"]:
        problems.append(f"{c['split_day_periods']} day periods span two weeks")
    if problems:
        raise CalendarError("invalid calendar: " + "; ".join(problems))
    return cal.select("cal_date", "day_period", "week_period")


def check_period_type(period_type: str) -> str:
    if period_type not in PERIOD_TYPES:
        raise ValueError(f"unknown period type {period_type!r}; expected 'day' or 'week'")
    return period_type


def period_column(period_type: str) -> str:
    return f"{check_period_type(period_type)}_period"


@dataclass(frozen=True)
class Period:
    """A resolved scoring period: its calendar rows and date bounds."""

    period_type: str
    period: int
    dates: DataFrame
    day_periods: tuple[int, ...]
    start: dt.date
    end: dt.date


def resolve_period(cal: DataFrame, period_type: str = "week", period: int | None = None) -> Period:
    """Resolve a day or week to its dates and day periods; unknown values raise ``ValueError``.

    The selected rows are at most one season of dates, so they are collected
    once to validate the period and to give literal bounds for scan pruning.
    """
    col = period_column(period_type)
    if period is None or isinstance(period, bool) or not isinstance(period, int):
        raise ValueError(f"period must be an integer, got {period!r}")
    dates = cal.where(F.col(col) == F.lit(period)).select("cal_date", "day_period")
    rows = dates.collect()
    if not rows:
        raise ValueError(f"unknown {period_type} period {period!r}: not in the calendar")
    day_periods = tuple(sorted({r["day_period"] for r in rows}))
    start = min(r["cal_date"] for r in rows)
    end = max(r["cal_date"] for r in rows)
    return Period(period_type, period, dates, day_periods, start, end)


def period_bounds(cal: DataFrame) -> DataFrame:
    """First and last date and the number of dates of every week and day period."""

    def bounds(kind: str, col: str) -> DataFrame:
        return cal.groupBy(F.col(col).alias("period")).agg(
            F.min("cal_date").alias("start_date"),
            F.max("cal_date").alias("end_date"),
            F.count(F.lit(1)).alias("n_dates"),
        ).select(F.lit(kind).alias("period_type"), "period", "start_date", "end_date", "n_dates")

    return bounds("week", "week_period").unionByName(bounds("day", "day_period"))


def day_to_week(cal: DataFrame) -> DataFrame:
    """One row per day period with its week (a validated calendar has exactly one)."""
    return cal.select("day_period", "week_period").distinct()
