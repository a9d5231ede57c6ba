"""Analyses on top of the KPI rollups: shares, growth, alert thresholds and a
rest-of-year forecast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.functions.metrics import CENTS, margin_pct, to_cents
from kpiforge.functions.periods import prior_window


def share_pct(part: Column, whole: Column) -> Column:
    """100 * part / whole, unrounded; null when the whole is 0."""
    return F.try_divide(part * 100, whole).cast("double")


def negative_margin_days(kpi_day: DataFrame) -> DataFrame:
    """Days on which a channel, group or the total sold below cost of goods."""
    return (kpi_day.where(F.col("profit_1") < 0)
                   .select("channel", "day", "net_revenue", "profit_1", "margin_pct"))


def band_mix(kpi_band: DataFrame) -> DataFrame:
    """Each band's share of its channel's monthly net revenue over non-null bands."""
    whole = F.sum("net_revenue").over(Window.partitionBy("channel", "month"))
    return kpi_band.select("channel", "price_band", "month", "net_revenue",
                           share_pct(F.col("net_revenue"), whole).alias("share_pct"))


def margin_trend(kpi_month: DataFrame) -> DataFrame:
    """Each channel's monthly margin, and the margin of the sums over the month
    and the two calendar months before it."""
    month_no = F.year("month") * 12 + F.month("month")
    quarter = Window.partitionBy("channel").orderBy(month_no).rangeBetween(-2, 0)
    revenue, cost = (to_cents(F.sum(m).over(quarter)) for m in ("net_revenue", "cogs"))
    return (kpi_month.select("channel", "is_group", "month", "margin_pct", revenue.alias("revenue"), cost.alias("cost"))
                     .select("channel", "is_group", "month", "margin_pct",
                             margin_pct(F.col("revenue"), F.col("cost")).alias("rolling_margin_pct")))


def band_price_drift(kpi_band: DataFrame, price_bands: DataFrame) -> DataFrame:
    """Revenue and cost per item of each price band and month, beside the band's
    limits (null for a label that is not in the band list)."""
    def per_item(amount: str) -> Column:
        return F.try_divide(F.col(amount).cast("double"), F.col("item_count")).alias(
            {"net_revenue": "revenue_per_item", "cogs": "cost_per_item"}[amount])

    limits = price_bands.select("price_band", "lower_eur", "upper_eur")
    return (kpi_band.select("price_band", "month", "item_count", per_item("net_revenue"), per_item("cogs"))
                    .join(limits, "price_band", "left"))


def channel_share(kpi_month: DataFrame) -> DataFrame:
    """Each leaf channel's share of the company's monthly net revenue.

    A window per month (one row per selling channel) gives the month total in
    the same pass, without reading the rollup twice.
    """
    leaves = kpi_month.where(~F.col("is_group")).select("channel", "month", "net_revenue")
    whole = F.sum("net_revenue").over(Window.partitionBy("month"))
    return leaves.select("channel", "month", "net_revenue",
                         share_pct(F.col("net_revenue"), whole).alias("share_pct"))


def monthly_yoy(kpi_month: DataFrame) -> DataFrame:
    """Each channel's monthly net revenue against the same month a year earlier.

    A window per channel ordered by month number picks the row exactly twelve
    months back (null when that month has no row), in one pass.
    """
    month_no = F.year("month") * 12 + F.month("month")
    year_back = Window.partitionBy("channel").orderBy(month_no).rangeBetween(-12, -12)
    out = kpi_month.select("channel", "month", "net_revenue",
                           F.max("net_revenue").over(year_back).alias("prior_net_revenue"))
    return out.select("channel", "month", "net_revenue", "prior_net_revenue",
                      F.try_divide((F.col("net_revenue") - F.col("prior_net_revenue")) * 100,
                                   F.col("prior_net_revenue")).cast("double").alias("yoy_pct"))


def daily_revenue_quantiles(kpi_day: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each channel's daily
    revenue; rank error at most n / accuracy, each a value of the data."""
    q = F.percentile_approx("net_revenue", [0.5, 0.9, 0.99], accuracy)
    out = kpi_day.groupBy("channel").agg(F.count(F.lit(1)).alias("days"), q.alias("_q"))
    return out.select("channel", "days", *[F.col("_q")[i].cast("decimal(18,2)").alias(n)
                                           for i, n in enumerate(["p50", "p90", "p99"])])


def revenue_change_drivers(cube: DataFrame, start: Column, end: Column) -> DataFrame:
    """Why each channel's revenue changed against the prior-year window, by price band.

    The volume effect is what the change in items sold would have brought at last
    year's revenue per item; the price effect is the rest. Without items on either
    side there is no price to compare, and the whole change counts as volume.
    """
    day = F.col("sale_date")
    in_current, in_prior = day.between(start, end), day.between(*prior_window(start, end, "prior_year"))

    def total(inside: Column, measure: str) -> Column:
        return F.coalesce(F.sum(F.when(inside, F.col(measure))), F.lit(0))

    sums = (cube.where(~F.col("is_group") & (in_current | in_prior)).groupBy("channel", "price_band")
                .agg(*[total(inside, m).cast(CENTS if m == "net_revenue" else "bigint").alias(f"{period}_{m}")
                       for m in ("net_revenue", "item_count")
                       for period, inside in (("cur", in_current), ("prior", in_prior))]))
    change = (F.col("cur_net_revenue") - F.col("prior_net_revenue")).cast("decimal(19,2)")
    items, prior_items = F.col("cur_item_count"), F.col("prior_item_count")
    per_item = F.try_divide(F.col("prior_net_revenue").cast("double"), prior_items)
    volume = (F.when((items <= 0) | (prior_items <= 0), change.cast("double"))
               .otherwise((items - prior_items) * per_item))
    return (sums.withColumn("change", change).withColumn("volume_effect", volume)
                .withColumn("price_effect", F.col("change").cast("double") - F.col("volume_effect")))
