"""Jobs for dashboard tables, period comparisons, series and differences.

Each job fixes the parameters of one saved dashboard view. Date ranges are
passed down as predicates on the lines, so only the lines of the windows are
de-duplicated and aggregated, and channel lists restrict the lines read to the
named channels and the members of the named groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions.formatting import metric_text
from kpiforge.functions.metrics import metric_column
from kpiforge.functions.periods import as_date, board_prior_window, period_label, prior_window
from kpiforge.functions.periods import bucket as bucket_of
from kpiforge.operators import board as board_ops
from kpiforge.operators import report as rep
from kpiforge.operators import scorecard as sc
from kpiforge.operators import series as ser
from kpiforge.operators.kpi import kpi_by_grain
from kpiforge.plans import common


def _windows_predicate(start, end, comparison=None):
    """Line predicate covering the current window and, if any, the prior one."""
    return common.date_range(None, None, *rep.windows_for(start, end, comparison).values())


def _cube(spark, base_dir, channels, start, end, comparison=None):
    return common.cube(spark, base_dir, _windows_predicate(start, end, comparison), channels)


def cube_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cube rows of TOTAL, Marketplaces and harbek-shop, band ' 0-10€', Q1 2023."""
    chans, start, end = ["TOTAL", "Marketplaces", "harbek-shop"], "2023-01-01", "2023-03-31"
    return rep.cube_slice(_cube(spark, base_dir, chans, start, end), chans, " 0-10€", start, end)


def opening_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a user sees before choosing anything: daily company revenue of the month to date."""
    # Without any sale there is no latest day, and every range is as empty as this one.
    latest = common.latest_frame(spark, base_dir).first()["latest_date"] or dt.date(1970, 1, 1)
    cube = _cube(spark, base_dir, ["TOTAL"], latest.replace(day=1), latest)
    return rep.default_report(cube, latest).select("channel", F.col("bucket").alias("day"), "net_revenue")


def kpi_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily net revenue of harbek-shop in band ' 0-10€', January to February 2024."""
    chans, start, end = ["harbek-shop"], "2024-01-01", "2024-02-29"
    out = rep.kpi_report(_cube(spark, base_dir, chans, start, end), chans, [" 0-10€"],
                         ["net_revenue"], start, end, "day")
    return out.select("channel", "price_band", F.col("bucket").alias("day"), "net_revenue")


def two_metric_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly net revenue and margin of Marketplaces for 2023, side by side."""
    chans, start, end = ["Marketplaces"], "2023-01-01", "2023-12-31"
    out = rep.kpi_report(_cube(spark, base_dir, chans, start, end), chans, None,
                         ["net_revenue", "margin_pct"], start, end, "month")
    return out.select("channel", F.col("bucket").alias("month"), "net_revenue", "margin_pct")


def multi_series_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue and orders of three channels x two bands, first half of 2024,
    numbered in the order asked for."""
    chans, bands = ["TOTAL", "harbek-shop", "Kalomart"], ["10-25€", " 0-10€"]
    start, end = "2024-01-01", "2024-06-30"
    out = rep.multi_series_report(_cube(spark, base_dir, chans, start, end), chans, bands,
                                  ["net_revenue", "order_count"], start, end, "month")
    return out.select("seq", "channel", "price_band", F.col("bucket").alias("month"),
                      "net_revenue", "order_count")


def _compare(spark, base_dir, channel, start, end, comparison, metric, grain="day", bucket_name="day"):
    cube = _cube(spark, base_dir, [channel], start, end, comparison)
    frame = rep.report_frame(cube, [channel], None, rep.windows_for(start, end, comparison), grain)
    return frame.select("period", F.col("bucket").alias(bucket_name), metric_column(metric).alias(metric))


def compare_prior_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily net revenue of Kalomart from leap day 2024 against the prior-year window."""
    return _compare(spark, base_dir, "Kalomart", "2024-02-29", "2024-03-10", "prior_year", "net_revenue")


def compare_prior_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily net revenue of harbek-shop in March 2024 against the overlapping prior-month window."""
    return _compare(spark, base_dir, "harbek-shop", "2024-03-01", "2024-03-31", "prior_month", "net_revenue")


def compare_prior_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily company orders over the 2024 year boundary against one week earlier."""
    return _compare(spark, base_dir, "TOTAL", "2024-01-01", "2024-01-10", "prior_week", "order_count")


def two_metric_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly company revenue and orders for March 2024 and its prior-month window;
    one row per period and month even where the windows share March."""
    chans, start, end, cmp_ = ["TOTAL"], "2024-03-01", "2024-03-31", "prior_month"
    out = rep.kpi_report(_cube(spark, base_dir, chans, start, end, cmp_), chans, None,
                         ["net_revenue", "order_count"], start, end, "month", cmp_)
    return out.select("period", F.col("bucket").alias("month"), "net_revenue", "order_count")


def total_monthly_vs_prior_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Company monthly net revenue and margin for Q1 2024 against as many days from 1 January 2023."""
    chans, start, end, prior = ["TOTAL"], "2024-01-01", "2024-03-31", "prior_year"
    frame = rep.report_frame(_cube(spark, base_dir, chans, start, end, prior), chans, None,
                             rep.windows_for(start, end, prior), "month")
    return frame.select("period", F.col("bucket").alias("month"), "net_revenue", "margin_pct")


def board_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Board view: monthly orders of harbek-shop and Marketplaces, 2024 to 15 May
    against all of 2023, June to December 2024 padded empty."""
    chans, start, end = ["harbek-shop", "Marketplaces"], "2024-01-01", "2024-05-15"
    ps, pe = board_prior_window(as_date(start))
    cube = common.cube(spark, base_dir, common.date_range(start, end, (ps, pe)), chans)
    return board_ops.board_report(cube, chans, "order_count", start, end)


def formatted_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly company KPIs for 2024 as display text with month labels."""
    start, end = "2024-01-01", "2024-12-31"
    kpis = kpi_by_grain(_cube(spark, base_dir, ["TOTAL"], start, end), "month")
    rows = kpis.where((F.col("channel") == "TOTAL") & F.col("month").between(as_date(start), as_date(end)))
    cols = ["order_count", "cogs", "item_count", "bundle_count", "net_revenue",
            "profit_1", "profit_2", "net_basket", "margin_pct"]
    return rows.select(period_label(F.col("month"), "month").alias("label"),
                       *[metric_text(c, F.col(c)).alias(c) for c in cols])


def _series_frame(spark, base_dir, channels, start, end, comparison, grain, bands=None):
    windows = rep.windows_for(start, end, comparison)
    cube = _cube(spark, base_dir, channels, start, end, comparison)
    return rep.report_frame(cube, channels, bands, windows, grain), windows


def long_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Named, ordered chart series of TOTAL and Kalomart monthly revenue and orders,
    Q1 2024 against as many days from 1 January 2023."""
    chans, metrics = ["TOTAL", "Kalomart"], ["net_revenue", "order_count"]
    frame, _ = _series_frame(spark, base_dir, chans, "2024-01-01", "2024-03-31", "prior_year", "month")
    return ser.long_series(frame, chans, metrics)


def _day_diff(spark, base_dir, align):
    start, end = "2024-03-01", "2024-03-31"
    frame, windows = _series_frame(spark, base_dir, ["Tandulo"], start, end, "prior_year", "day")
    starts = {k: v[0] for k, v in windows.items()}
    paired = ser.align_periods(frame, F.col("net_revenue"), ["channel"], starts, "day", align)
    return paired.select(
        F.col("bucket").alias("day"),
        F.col("align_key").alias("day_offset" if align == "offset" else "position"),
        "cur_value", "prior_value",
        (F.col("cur_value") - F.col("prior_value")).alias("abs_diff"),
        ser.percent_change(F.col("cur_value"), F.col("prior_value")).alias("pct_diff"))


def diff_by_offset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily Tandulo revenue, March 2024 against March 2023, paired by day offset."""
    return _day_diff(spark, base_dir, "offset")


def diff_by_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily Tandulo revenue, March 2024 against March 2023, paired by position."""
    return _day_diff(spark, base_dir, "position")


def _month_diffs(spark, base_dir, metrics):
    start, end = "2024-01-01", "2024-06-30"
    frame, windows = _series_frame(spark, base_dir, ["Kalomart"], start, end, "prior_year", "month")
    starts = {k: v[0] for k, v in windows.items()}
    long = frame.select("channel", "period", "bucket", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), metric_column(m).cast("double").alias("value")) for m in metrics]))
        .alias("m")).select("channel", "period", "bucket", "m.*")
    paired = ser.align_periods(long, F.col("value"), ["channel", "metric"], starts, "month")
    return paired.select("metric", F.col("bucket").alias("month"), "cur_value", "prior_value")


def diff_absolute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change of Kalomart's monthly revenue and margin, H1 2024 against H1 2023."""
    out = _month_diffs(spark, base_dir, ["net_revenue", "margin_pct"])
    return out.withColumn("diff", F.col("cur_value") - F.col("prior_value"))


def diff_percent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent change of Kalomart's monthly revenue and orders, H1 2024 against H1 2023."""
    out = _month_diffs(spark, base_dir, ["net_revenue", "order_count"])
    return out.withColumn("pct", ser.percent_change(F.col("cur_value"), F.col("prior_value")))


def _gap(paired, first_name, second_name):
    a, b = F.col("first_value"), F.col("second_value")
    return paired.select(F.col("bucket").alias("month"), a.alias(first_name), b.alias(second_name),
                         (a - b).alias("abs_diff"), ser.percent_change(a, b).alias("pct_diff"))


def diff_channels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue gap between the Kalomart and Zentrixa groups in 2024."""
    chans, start, end = ["Kalomart", "Zentrixa"], "2024-01-01", "2024-12-31"
    frame, _ = _series_frame(spark, base_dir, chans, start, end, None, "month")
    return _gap(ser.pair_series(frame, F.col("net_revenue"), "channel", *chans),
                "first_revenue", "second_revenue")


def diff_price_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly company revenue gap between bands '10-25€' and ' 0-10€' in 2024."""
    bands, start, end = ["10-25€", " 0-10€"], "2024-01-01", "2024-12-31"
    frame, _ = _series_frame(spark, base_dir, ["TOTAL"], start, end, None, "month", bands)
    return _gap(ser.pair_series(frame, F.col("net_revenue"), "price_band", *bands),
                "first_revenue", "second_revenue")


def diff_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly gap between company net revenue and cost of goods in 2024."""
    frame, _ = _series_frame(spark, base_dir, ["TOTAL"], "2024-01-01", "2024-12-31", None, "month")
    a, b = F.col("net_revenue"), F.col("cogs")
    return frame.select(F.col("bucket").alias("month"), a, b, (a - b).alias("abs_diff"),
                        ser.percent_change(a, b).alias("pct_diff"))


def series_value_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shared axis range over monthly revenue and profit after fees of TOTAL and
    Marketplaces in 2024."""
    chans = ["TOTAL", "Marketplaces"]
    frame, _ = _series_frame(spark, base_dir, chans, "2024-01-01", "2024-12-31", None, "month")
    return ser.report_value_range(frame, "net_revenue", "profit_2")


def mtd_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-to-date KPIs of every channel against the prior year, as of the latest sale day."""
    latest = common.latest_sale_date(spark, base_dir)
    start = F.trunc(latest, "month")
    where = common.date_range(start, latest, prior_window(start, latest, "prior_year"))
    return sc.month_to_date_scorecard(common.cube(spark, base_dir, where), latest)


def ytd_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-to-date KPIs of every channel against the same days of the prior year."""
    latest = common.latest_sale_date(spark, base_dir)
    start = F.trunc(latest, "year")
    where = common.date_range(start, latest, prior_window(start, latest, "prior_year"))
    return sc.year_to_date_scorecard(common.cube(spark, base_dir, where), latest)


def period_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels of every day, month, quarter and year bucket of TOTAL, with a date-order sort key."""
    from pyspark.sql import Window
    cube = common.cube(spark, base_dir, None, ["TOTAL"]).where(F.col("channel") == "TOTAL")
    day = F.col("sale_date")
    buckets = (cube.select(F.explode(F.array(*[
                   F.struct(F.lit(g).alias("grain"), bucket_of(day, g).alias("bucket"))
                   for g in ["day", "month", "quarter", "year"]])).alias("b"))
                   .select("b.*").distinct())
    w = Window.partitionBy("grain").orderBy("bucket")
    return buckets.select("grain", "bucket", period_label(F.col("bucket"), F.col("grain")).alias("label"),
                          F.row_number().over(w).cast("int").alias("sort_key"))
