"""Jobs for shares, growth, thresholds and forecasts over the KPI rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions.periods import prior_window
from kpiforge.operators import insights as ins
from kpiforge.operators.cube import TOTAL
from kpiforge.operators.kpi import kpi_by_grain, kpi_by_price_band
from kpiforge.plans import common


def negative_margin_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which a channel, group or the total sold below cost of goods."""
    return ins.negative_margin_days(kpi_by_grain(common.cube(spark, base_dir), "day"))


def band_mix_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each band's share of a channel's monthly net revenue."""
    return ins.band_mix(kpi_by_price_band(common.cube(spark, base_dir), "month"))


def channel_share_of_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each selling channel's share of the company's monthly net revenue."""
    return ins.channel_share(kpi_by_grain(common.cube(spark, base_dir), "month"))


def channel_margin_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly and rolling three-month margin of every channel, to spot eroding ones."""
    return ins.margin_trend(kpi_by_grain(common.cube(spark, base_dir), "month"))


def band_price_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Company revenue and cost per item by price band and month against the band's limits."""
    total = common.cube(spark, base_dir).where(F.col("channel") == TOTAL)
    return ins.band_price_drift(kpi_by_price_band(total, "month"), common.price_bands(spark, base_dir))


def monthly_yoy_all_channels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net revenue growth against the same month last year, every channel."""
    return ins.monthly_yoy(kpi_by_grain(common.cube(spark, base_dir), "month"))


def daily_revenue_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of each channel's daily net revenue."""
    return ins.daily_revenue_quantiles(kpi_by_grain(common.cube(spark, base_dir), "day"))


def revenue_change_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-to-date revenue change of every selling channel by price band: more items, or a higher price."""
    latest = common.latest_sale_date(spark, base_dir)
    start = F.trunc(latest, "year")
    where = common.date_range(start, latest, prior_window(start, latest, "prior_year"))
    return ins.revenue_change_drivers(common.cube(spark, base_dir, where), start, latest)
