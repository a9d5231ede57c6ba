"""To-date scorecards: every cube channel's KPIs over a to-date window against
the same-length window one year earlier, in one pass over the cube."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.functions.metrics import margin_pct, to_cents
from kpiforge.functions.periods import prior_window
from kpiforge.operators.series import percent_change

SCORECARD_COLUMNS = ["channel", "is_group", "cur_net_revenue", "prior_net_revenue",
                     "revenue_change_pct", "cur_order_count", "prior_order_count",
                     "cur_margin_pct", "prior_margin_pct"]


def scorecard(cube: DataFrame, start: Column, end: Column) -> DataFrame:
    """Per channel: sums over ``start``..``end`` and over the prior-year window.

    A day inside both windows counts in both. Conditional sums avoid a second
    scan or a join between the two windows.
    """
    ps, pe = prior_window(start, end, "prior_year")
    day = F.col("sale_date")
    in_cur, in_prior = day.between(start, end), day.between(ps, pe)

    def total(cond: Column, col: str) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col(col))), F.lit(0))

    sums = (cube.where(in_cur | in_prior)
                .groupBy("channel", "is_group")
                .agg(total(in_cur, "net_revenue").alias("cur_rev"),
                     total(in_prior, "net_revenue").alias("prior_rev"),
                     total(in_cur, "cogs").alias("cur_cogs"),
                     total(in_prior, "cogs").alias("prior_cogs"),
                     total(in_cur, "order_count").alias("cur_orders"),
                     total(in_prior, "order_count").alias("prior_orders")))
    cur_rev, prior_rev = to_cents(F.col("cur_rev")), to_cents(F.col("prior_rev"))
    return sums.select(
        "channel", "is_group",
        cur_rev.alias("cur_net_revenue"),
        prior_rev.alias("prior_net_revenue"),
        percent_change(cur_rev, prior_rev).alias("revenue_change_pct"),
        F.col("cur_orders").cast("bigint").alias("cur_order_count"),
        F.col("prior_orders").cast("bigint").alias("prior_order_count"),
        margin_pct(cur_rev, to_cents(F.col("cur_cogs"))).alias("cur_margin_pct"),
        margin_pct(prior_rev, to_cents(F.col("prior_cogs"))).alias("prior_margin_pct"))


def month_to_date_scorecard(cube: DataFrame, as_of: Column) -> DataFrame:
    return scorecard(cube, F.trunc(as_of, "month"), as_of)


def year_to_date_scorecard(cube: DataFrame, as_of: Column) -> DataFrame:
    return scorecard(cube, F.trunc(as_of, "year"), as_of)
