"""KPI rollups of the cube by calendar grain, price band and weekday."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.functions.metrics import finish_measures, margin_pct, sum_measures, to_cents, with_ratios
from kpiforge.functions.periods import bucket, iso_weekday


def kpi_by_grain(cube: DataFrame, grain: str, name: str | None = None) -> DataFrame:
    """KPIs per channel and calendar bucket, all bands together.

    Sums run over the cube's cent values (a leaf's null-band rows included);
    ratios are recomputed from the bucket's sums. ``name`` is the bucket column
    (defaults to the grain: day, month, quarter or year).
    """
    col = name or grain
    sums = (cube.groupBy("channel", "is_group", bucket(F.col("sale_date"), grain).alias(col))
                .agg(*sum_measures()))
    return with_ratios(sums.select("channel", "is_group", col, *finish_measures(sums)))


def kpi_by_price_band(cube: DataFrame, grain: str = "month") -> DataFrame:
    """KPIs per channel, band and bucket; each non-null band is its own series."""
    sums = (cube.where(F.col("price_band").isNotNull())
                .groupBy("channel", "price_band", bucket(F.col("sale_date"), grain).alias(grain))
                .agg(*sum_measures()))
    return with_ratios(sums.select("channel", "price_band", grain, *finish_measures(sums)))


def kpi_by_weekday(kpi_day: DataFrame) -> DataFrame:
    """Net revenue and orders per channel and ISO weekday (1 = Monday), with the
    margin recomputed from the summed revenue and cost."""
    sums = (kpi_day.groupBy("channel", iso_weekday(F.col("day")).cast("int").alias("weekday"))
                   .agg(F.count(F.lit(1)).alias("days"),
                        F.sum("net_revenue").alias("net_revenue"),
                        F.sum("order_count").alias("order_count"),
                        F.sum("cogs").alias("cogs")))
    return sums.select("channel", "weekday", "days",
                       to_cents(F.col("net_revenue")).alias("net_revenue"),
                       F.col("order_count").cast("bigint").alias("order_count"),
                       margin_pct(to_cents(F.col("net_revenue")), to_cents(F.col("cogs")))
                       .alias("margin_pct"))

