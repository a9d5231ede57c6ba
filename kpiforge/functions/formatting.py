"""Display text for report values: euro amounts, percentages and whole counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kpiforge.functions.metrics import COUNTS, CURRENCY_METRICS, PERCENT_METRICS


def two_decimals(c: Column) -> Column:
    """Exactly two decimals, a leading '-' when negative, no grouping; null stays null.

    Casting to ``decimal(38,2)`` rounds half up and prints plain digits, unlike
    ``format_number`` (which groups thousands).
    """
    return F.bround(c.cast("decimal(38,6)"), 2).cast("decimal(38,2)").cast("string")


def euro_text(c: Column) -> Column:
    return F.concat(two_decimals(c), F.lit("€"))


def percent_text(c: Column) -> Column:
    return F.concat(two_decimals(c), F.lit("%"))


def count_text(c: Column) -> Column:
    return c.cast("bigint").cast("string")


def metric_text(name: str, c: Column) -> Column:
    """Display text of metric ``name``: € for money and basket, % for margin,
    plain integers for counts. Null stays null, never a lone unit."""
    if name in CURRENCY_METRICS:
        return euro_text(c)
    if name in PERCENT_METRICS:
        return percent_text(c)
    if name in COUNTS:
        return count_text(c)
    return c.cast("string")
