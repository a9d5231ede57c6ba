"""Windows looked up in running totals against sums over their days."""

import datetime as dt
import random

from pyspark.sql import functions as F

from kpiforge.functions.metrics import MEASURES
from kpiforge.operators.running_cube import bucket_sums, day_sums, days_of, running_cube


def test_any_window_equals_the_sum_of_its_days(spark):
    rng, first = random.Random(5), dt.date(2020, 11, 20)
    keys = [(channel, band) for channel in ("a", "b") for band in ("x", "y", None)]
    # Sales with gaps of up to several months.
    rows = [(*key, first + dt.timedelta(days=day), rng.randint(-3, 9)) for key in keys
            for day in rng.sample(range(rng.choice([60, 500])), 25)]
    cube = spark.createDataFrame(rows, "channel string, price_band string, sale_date date, v int").select(
        "channel", "price_band", "sale_date",
        *[F.col("v").cast("bigint" if m.endswith("count") else "decimal(18,2)").alias(m) for m in MEASURES])
    windows = []
    for i in range(200):
        start = first + dt.timedelta(days=rng.randint(-90, 600))
        windows.append((i, rng.choice("abc"), rng.choice(["x", "y", None]), start, start + dt.timedelta(days=rng.choice([0, 3, 40, 400]))))
    buckets = spark.createDataFrame(windows, "id int, channel string, band string, first_day date, final_day date")
    last_day = F.lit(max(row[2] for row in rows))
    got = {row.id: row for row in bucket_sums(buckets, running_cube(cube), last_day, ["id"]).collect()}
    expected = {}
    for i, channel, band, start, end in windows:
        inside = [v for c, b, day, v in rows if c == channel and band in (None, b) and start <= day <= end]
        if inside:
            expected[i] = sum(inside)
    assert {i: int(row.net_revenue) for i, row in got.items()} == expected == {i: row.order_count for i, row in got.items()}
    months = F.explode(F.sequence(F.trunc("first_day", "month"), F.trunc("final_day", "month"), F.expr("INTERVAL 1 MONTH")))
    asked = buckets.select("id", "channel", "band", F.col("first_day").alias("w_start"), F.col("final_day").alias("w_end"), months.alias("month"))
    by_day = {(row.id, row.bucket): int(row.net_revenue) for row in day_sums(asked, running_cube(cube), ["id"]).collect()}
    on_days = {}
    for i, channel, band, start, end in windows:
        for c, b, day, v in rows:
            if c == channel and band in (None, b) and start <= day <= end:
                on_days[i, day] = on_days.get((i, day), 0) + v
    assert by_day == on_days


def test_only_days_of_asked_months_are_dealt_out(spark):
    days = [(channel, "x", dt.date(2021, month, day), 1) for channel in "ab" for month in (1, 2, 3) for day in (1, 2)]
    cube = spark.createDataFrame(days, "channel string, price_band string, sale_date date, v int").select(
        "channel", "price_band", "sale_date",
        *[F.col("v").cast("bigint" if m.endswith("count") else "decimal(18,2)").alias(m) for m in MEASURES])
    asked = spark.createDataFrame([("a", dt.date(2021, 2, 1)), ("c", dt.date(2021, 1, 1))], "channel string, month date")
    dealt = days_of(asked, running_cube(cube))
    assert sorted((row.channel, row.sale_date) for row in dealt.collect()) == [("a", dt.date(2021, 2, 1)), ("a", dt.date(2021, 2, 2))]


def test_empty_cube(spark):
    cube = spark.createDataFrame([], "channel string, price_band string, sale_date date, " + ", ".join(
        f"{m} {'bigint' if m.endswith('count') else 'decimal(18,2)'}" for m in MEASURES))
    assert running_cube(cube).count() == 0
