import datetime as dt

import pytest
from pyspark.sql import functions as F

from kpiforge.functions.periods import board_prior_window, bucket, iso_weekday, period_label, prior_window
from kpiforge.operators.board import padding_months

D = dt.date.fromisoformat

WINDOWS = [
    ("prior_week", "2019-02-11", "2019-02-13", "2019-02-04", "2019-02-06"),
    ("prior_week", "2019-01-01", "2019-01-10", "2018-12-25", "2019-01-03"),
    ("prior_month", "2019-03-01", "2019-03-31", "2019-02-01", "2019-03-03"),
    ("prior_month", "2019-03-31", "2019-03-31", "2019-02-28", "2019-02-28"),
    ("prior_month", "2019-02-28", "2019-02-28", "2019-01-28", "2019-01-28"),
    ("prior_year", "2020-02-29", "2020-03-01", "2019-02-28", "2019-03-01"),
    ("prior_year", "2020-01-01", "2020-12-31", "2019-01-01", "2020-01-01"),
    ("prior_year", "2024-02-29", "2024-03-10", "2023-02-28", "2023-03-10"),
]


@pytest.mark.parametrize("kind,start,end,ps,pe", WINDOWS)
def test_prior_window(spark, kind, start, end, ps, pe):
    s, e = prior_window(start, end, kind)
    row = spark.range(1).select(s.alias("s"), e.alias("e")).first()
    assert (row.s, row.e) == (D(ps), D(pe))


def test_prior_window_from_columns(spark):
    df = spark.createDataFrame([(k, D(s), D(e)) for k, s, e, _, _ in WINDOWS], "k string, s date, e date")
    s, e = prior_window(F.col("s"), F.col("e"), F.col("k"))
    got = [(r.ps, r.pe) for r in df.select(s.alias("ps"), e.alias("pe")).collect()]
    assert got == [(D(ps), D(pe)) for _, _, _, ps, pe in WINDOWS]


def test_board_window_and_padding(spark):
    s, e = board_prior_window("2024-02-29")
    row = spark.range(1).select(s.alias("s"), e.alias("e"),
                                padding_months(F.lit(D("2024-05-15"))).alias("p"),
                                padding_months(F.lit(D("2024-12-01"))).alias("dec")).first()
    assert (row.s, row.e) == (D("2023-02-28"), D("2023-12-31"))
    assert row.p == [D(f"2024-{m:02d}-01") for m in range(6, 13)]
    assert row.dec == []


def test_buckets_labels_and_weekday(spark):
    d = F.lit(D("2024-05-07"))
    row = spark.range(1).select(
        *[bucket(d, g).alias(g) for g in ["day", "month", "quarter", "year"]],
        *[period_label(bucket(d, g), g).alias(f"l_{g}") for g in ["day", "month", "quarter", "year"]],
        iso_weekday(d).alias("wd"), iso_weekday(F.lit(D("2024-05-12"))).alias("sun")).first()
    assert (row.day, row.month, row.quarter, row.year) == (D("2024-05-07"), D("2024-05-01"),
                                                           D("2024-04-01"), D("2024-01-01"))
    assert (row.l_day, row.l_month, row.l_quarter, row.l_year) == ("07/05/2024", "05/2024", "Q2/2024", "2024")
    assert (row.wd, row.sun) == (2, 7)


def test_unknown_grain_is_rejected():
    with pytest.raises(ValueError):
        bucket(F.col("d"), "week")


def _shift_months(day, months):
    """Calendar month shift, clamped to the month's last day."""
    import calendar
    total = day.year * 12 + (day.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    return dt.date(year, month, min(day.day, calendar.monthrange(year, month)[1]))


def test_prior_windows_on_random_dates(spark):
    import random
    rnd = random.Random(7)
    cases = []
    for _ in range(400):
        start = dt.date(2019, 1, 1) + dt.timedelta(days=rnd.randrange(0, 2200))
        end = start + dt.timedelta(days=rnd.randrange(0, 400))
        cases.append((rnd.choice(["prior_week", "prior_month", "prior_year"]), start, end))
    cases += [("prior_year", D("2024-02-29"), D("2024-02-29")), ("prior_month", D("2024-03-31"), D("2024-04-30")),
              ("prior_month", D("2023-12-31"), D("2024-01-02"))]
    df = spark.createDataFrame(cases, "k string, s date, e date")
    ps, pe = prior_window(F.col("s"), F.col("e"), F.col("k"))
    got = [(r.ps, r.pe) for r in df.select(ps.alias("ps"), pe.alias("pe")).collect()]
    expected = []
    for kind, start, end in cases:
        shifted = {"prior_week": start - dt.timedelta(days=7), "prior_month": _shift_months(start, -1),
                   "prior_year": _shift_months(start, -12)}[kind]
        expected.append((shifted, shifted + (end - start)))
    assert got == expected
