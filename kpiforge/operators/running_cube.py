"""The cube as running totals over months, so that any window is the difference of two look-ups, however long it is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.functions.metrics import CENTS, MEASURES, MONEY
from kpiforge.session import broadcast_if_small

# Rows so far tell whether a window has any cube rows at all.
_TOTALS = ["n_rows", *MEASURES]
_SERIES = ["channel", "price_band"]


def running_cube(cube: DataFrame) -> DataFrame:
    """Cube rows with their month and money in whole cents, as the look-ups read them."""
    return cube.select(*_SERIES, F.trunc("sale_date", "month").alias("month"), "sale_date",
                       *[(F.col(m) * 100 if m in MONEY else F.col(m)).cast("bigint").alias(m) for m in MEASURES],
                       F.lit(1).cast("bigint").alias("n_rows")).where("channel IS NOT NULL AND month IS NOT NULL")


def days_of(asked: DataFrame, running: DataFrame) -> DataFrame:
    """The days of each ``channel`` and ``month`` in ``asked``, dealt out by them; other days are not shuffled."""
    months = asked.groupBy("channel").agg(F.collect_set("month").alias("months"))
    return (running.join(broadcast_if_small(months), "channel").where(F.array_contains("months", F.col("month")))
                   .drop("months").repartition("channel", "month"))


def _earlier_months(running: DataFrame, last_day: Column) -> DataFrame:
    """The totals of all months before ``month``, for each series and month up to the one after ``last_day``."""
    months = running.groupBy(*_SERIES, "month").agg(*[F.sum(m).alias(m) for m in _TOTALS])
    in_order = Window.partitionBy(*_SERIES).orderBy("month")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.lead("month").over(in_order), F.add_months(F.trunc(last_day, "month"), 1))
    held = months.select(*_SERIES, F.add_months("month", 1).alias("since"), until.alias("until"),
                         *[F.sum(m).over(so_far).alias(m) for m in _TOTALS])
    return held.select(*_SERIES, F.explode(F.sequence("since", "until", F.expr("INTERVAL 1 MONTH"))).alias("month"), *_TOTALS)


def bucket_sums(buckets: DataFrame, running: DataFrame, last_day: Column, keys: list[str]) -> DataFrame:
    """Sums of each measure over the days ``first_day`` to ``final_day`` of each bucket, for buckets with cube rows.

    ``buckets`` has ``channel``, ``band`` (null: all bands) and ``keys``. ``last_day`` is the cube's last one. What was sold
    before a day are the totals of the earlier months and, within a month, its days so far.
    """
    after_last = F.date_add(last_day, 1)
    edges = F.array(F.struct(F.lit(1).alias("sign"), F.least(F.date_add("final_day", 1), after_last).alias("before")),
                    F.struct(F.lit(-1).alias("sign"), F.least("first_day", after_last).alias("before")))
    edge = (buckets.select("channel", "band", *[k for k in keys if k not in ("channel", "band")], F.explode(edges).alias("edge"))
                   .select("*", "edge.*").drop("edge").withColumn("month", F.trunc("before", "month")))
    asked_band = F.col("band").isNull() | (F.col("band") == F.col("price_band"))
    signed = [F.sum(F.col("sign") * F.col(m)).alias(m) for m in _TOTALS]
    months = edge.join(_earlier_months(running, last_day), ["channel", "month"]).where(asked_band)
    within = edge.where(F.col("before") > F.col("month"))
    days = (within.join(days_of(within, running), ["channel", "month"])
                .where(asked_band & (F.col("sale_date") < F.col("before"))))
    found = months.select(*keys, "sign", *_TOTALS).unionByName(days.select(*keys, "sign", *_TOTALS))
    return _in_euros(found.groupBy(*keys).agg(*signed))


def day_sums(windows: DataFrame, running: DataFrame, keys: list[str]) -> DataFrame:
    """Sums of each measure on each day from ``w_start`` to ``w_end`` with cube rows, as ``bucket``.

    ``windows`` has ``channel``, ``band`` (null: all bands), ``keys``, and a row for each ``month`` of a window. The rows of
    a day stay where the channel's month is, so that they are added up without another shuffle.
    """
    found = (windows.join(days_of(windows, running), ["channel", "month"])
                    .where((F.col("band").isNull() | (F.col("band") == F.col("price_band")))
                           & F.col("sale_date").between(F.col("w_start"), F.col("w_end"))))
    by = [*keys, *[k for k in ("channel", "month") if k not in keys], F.col("sale_date").alias("bucket")]
    return _in_euros(found.groupBy(*by).agg(*[F.sum(m).alias(m) for m in _TOTALS]).select(*keys, "bucket", *_TOTALS))


def _in_euros(sums: DataFrame) -> DataFrame:
    euros = {m: (F.col(m).cast("decimal(20,0)") / 100).cast(CENTS) for m in MONEY}
    return sums.where("n_rows > 0").drop("n_rows").withColumns(euros)
