"""The metric catalogue: seven additive measures and two ratios.

Counts are whole numbers; money is exact decimal. Sums skip nulls and give 0
when nothing is summed. Ratios are never averaged: they are recomputed from the
summed (cent-rounded) measures at every level, rounded half to even to two
decimals, and null when the divisor is zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Metric names in catalogue order.
METRICS = ["net_revenue", "order_count", "cogs", "item_count", "bundle_count",
           "profit_1", "profit_2", "net_basket", "margin_pct"]

# Additive measures in cube column order.
MEASURES = ["order_count", "cogs", "item_count", "bundle_count", "net_revenue",
            "profit_1", "profit_2"]
COUNTS = ["order_count", "item_count", "bundle_count"]
MONEY = ["cogs", "net_revenue", "profit_1", "profit_2"]
RATIOS = ["net_basket", "margin_pct"]

# Measures shown with a euro sign; margin is shown in percent.
CURRENCY_METRICS = ["net_revenue", "profit_1", "profit_2", "net_basket", "cogs"]
PERCENT_METRICS = ["margin_pct"]

CENTS = "decimal(18,2)"

DEFAULT_METRIC = "net_revenue"


def sum_measures(measures: list[str] = MEASURES) -> list[Column]:
    """Aggregations summing each measure at full precision, 0 when all null."""
    return [F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures]


# Money is summed internally as whole micro-euros (bigint): exact for values
# with at most six decimals, and much cheaper than wide decimal buffers. A
# bigint holds about 9.2 trillion euros per summed key; beyond that ANSI mode
# raises an overflow error instead of wrapping.
MICRO = 1_000_000
EXACT_MONEY = "decimal(38,6)"


def to_micro(c: Column) -> Column:
    """A six-decimal money value as whole micro-euros."""
    return (c * MICRO).cast("bigint")


def from_micro(c: Column) -> Column:
    """Whole micro-euros back to an exact six-decimal amount."""
    return (c.cast("decimal(38,0)") * F.lit(0.000001).cast("decimal(7,6)")).cast(EXACT_MONEY)


def to_cents(c: Column) -> Column:
    """Round half to even to cents."""
    return F.bround(c, 2).cast(CENTS)


def finish_measures(df: DataFrame, measures: list[str] = MEASURES) -> list[Column]:
    """Measure columns in final form: counts as bigint, money in cents."""
    out = []
    for m in measures:
        if m in COUNTS:
            out.append(F.col(m).cast("bigint").alias(m))
        else:
            out.append(to_cents(F.col(m)).alias(m))
    return out


def round_ratio(c: Column) -> Column:
    """Round an exact decimal ratio half to even to two decimals, as a double."""
    return F.bround(c, 2).cast("double")


def net_basket(net_revenue: Column, order_count: Column) -> Column:
    """Net revenue per order; null when there are no orders."""
    return round_ratio(F.try_divide(net_revenue.cast(CENTS), order_count.cast("bigint")))


def margin_pct(net_revenue: Column, cogs: Column) -> Column:
    """Margin after cost of goods in percent of net revenue; null on zero revenue."""
    numerator = ((net_revenue - cogs) * 100).cast("decimal(22,2)")
    return round_ratio(F.try_divide(numerator, net_revenue.cast(CENTS)))


def with_ratios(df: DataFrame) -> DataFrame:
    """Add ``net_basket`` and ``margin_pct`` computed from the row's sums."""
    return (df.withColumn("net_basket", net_basket(F.col("net_revenue"), F.col("order_count")))
              .withColumn("margin_pct", margin_pct(F.col("net_revenue"), F.col("cogs"))))


def metric_column(name: str) -> Column:
    """The value of metric ``name`` on a row holding summed measures."""
    if name == "net_basket":
        return net_basket(F.col("net_revenue"), F.col("order_count"))
    if name == "margin_pct":
        return margin_pct(F.col("net_revenue"), F.col("cogs"))
    if name not in MEASURES:
        raise ValueError(f"unknown metric {name!r}; expected one of {', '.join(METRICS)}")
    return F.col(name)


def metric_by_name(name: Column, scale_type: str = "decimal(20,2)") -> Column:
    """The value of the metric whose name is held in column ``name``, as a
    decimal; for rows that ask for different metrics in one table. The row
    must already carry every metric column (measures and ratios)."""
    expr = None
    for m in METRICS:
        value = F.col(m).cast(scale_type)
        expr = F.when(name == m, value) if expr is None else expr.when(name == m, value)
    return expr

