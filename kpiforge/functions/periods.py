"""Calendar buckets, comparison windows and period labels as Column expressions.

All date arithmetic is expressed on Columns, so literal parameters fold to
constants (and reach the Parquet scan as pushed filters) while per-row
parameters, such as the ranges of saved report requests, use the same rules.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ["day", "month", "quarter", "year"]
COMPARISONS = ["prior_week", "prior_month", "prior_year"]


def as_date(value) -> Column:
    """A date literal from ``datetime.date``, ISO text or a Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def utc_day(moment: Column) -> Column:
    """The calendar day of a timestamp in UTC, whatever the session's time zone."""
    return F.to_date(F.to_utc_timestamp(moment, F.current_timezone()))


def utc_moment(local: Column) -> Column:
    """The timestamp that a date or text names in UTC, whatever the session's time zone."""
    return F.from_utc_timestamp(F.to_timestamp(local), F.current_timezone())


def bucket(day: Column, grain: str | Column) -> Column:
    """First day of the day, month, quarter or year containing ``day``."""
    if isinstance(grain, str):
        if grain == "day":
            return day
        if grain in ("month", "quarter", "year"):
            return F.trunc(day, grain)
        raise ValueError(f"unknown grain {grain!r}; expected one of {', '.join(GRAINS)}")
    return (F.when(grain == "day", day)
            .when(grain == "month", F.trunc(day, "month"))
            .when(grain == "quarter", F.trunc(day, "quarter"))
            .when(grain == "year", F.trunc(day, "year")))


def prior_start(start: Column, comparison: str | Column) -> Column:
    """Start of the comparison window.

    prior_year: one calendar year back (29 February becomes 28 February);
    prior_month: one calendar month back, clamped to the month's last day;
    prior_week: seven days back.
    """
    if isinstance(comparison, str):
        if comparison == "prior_year":
            return F.add_months(start, -12)
        if comparison == "prior_month":
            return F.add_months(start, -1)
        if comparison == "prior_week":
            return F.date_sub(start, 7)
        raise ValueError(f"unknown comparison {comparison!r}; expected one of {', '.join(COMPARISONS)}")
    return (F.when(comparison == "prior_year", F.add_months(start, -12))
            .when(comparison == "prior_month", F.add_months(start, -1))
            .when(comparison == "prior_week", F.date_sub(start, 7)))


def prior_window(start, end, comparison: str | Column) -> tuple[Column, Column]:
    """The comparison window: shifted start, and the same number of days.

    The end is the shifted start plus ``end - start`` days, not the shifted
    end, so both windows always have equal length and may overlap.
    """
    s, e = as_date(start), as_date(end)
    ps = prior_start(s, comparison)
    return ps, F.date_add(ps, F.datediff(e, s))


def board_prior_window(start) -> tuple[Column, Column]:
    """Prior-year window of the board report: one year before ``start``
    through 31 December of that year."""
    ps = F.add_months(as_date(start), -12)
    return ps, F.make_date(F.year(ps), F.lit(12), F.lit(31))


def month_to_date(as_of) -> tuple[Column, Column]:
    d = as_date(as_of)
    return F.trunc(d, "month"), d


def year_to_date(as_of) -> tuple[Column, Column]:
    d = as_date(as_of)
    return F.trunc(d, "year"), d


def iso_weekday(day: Column) -> Column:
    """Day of week from 1 = Monday to 7 = Sunday."""
    return F.weekday(day) + 1


def period_label(bucket_col: Column, grain: str | Column) -> Column:
    """Display label of a bucket: 07/05/2024, 05/2024, Q2/2024 or 2024."""
    quarter = F.concat(F.lit("Q"), F.quarter(bucket_col).cast("string"), F.lit("/"),
                       F.date_format(bucket_col, "yyyy"))
    if isinstance(grain, str):
        if grain == "day":
            return F.date_format(bucket_col, "dd/MM/yyyy")
        if grain == "month":
            return F.date_format(bucket_col, "MM/yyyy")
        if grain == "quarter":
            return quarter
        if grain == "year":
            return F.date_format(bucket_col, "yyyy")
        raise ValueError(f"unknown grain {grain!r}")
    return (F.when(grain == "day", F.date_format(bucket_col, "dd/MM/yyyy"))
            .when(grain == "month", F.date_format(bucket_col, "MM/yyyy"))
            .when(grain == "quarter", quarter)
            .when(grain == "year", F.date_format(bucket_col, "yyyy")))
