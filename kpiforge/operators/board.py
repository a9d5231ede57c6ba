"""The monthly board report: a metric per channel this year to date against the
whole prior year, with the rest of this year padded with empty months."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.functions.metrics import metric_column
from kpiforge.functions.periods import as_date, board_prior_window
from kpiforge.operators.report import report_frame


def padding_months(end: Column) -> Column:
    """First days of the months after ``end``'s month through December of its year.

    Built from the twelve month numbers and filtered, so an end in December
    gives an empty list rather than a reversed sequence.
    """
    months = F.sequence(F.lit(1), F.lit(12))
    later = F.filter(months, lambda m: m > F.month(end))
    return F.transform(later, lambda m: F.make_date(F.year(end), m, F.lit(1)))


def board_report(cube: DataFrame, channels: Sequence[str], metric: str, start, end) -> DataFrame:
    """Rows (channel, period, month, <metric>): current months of ``start``..``end``,
    prior months from one year before ``start`` to 31 December of that year, and
    current rows with a null value for each month after ``end`` in its year.

    Past months without sales stay absent; padding is added for each requested
    channel that exists in the cube.
    """
    s, e = as_date(start), as_date(end)
    ps, pe = board_prior_window(s)
    frame = report_frame(cube, channels, None, {"current": (s, e), "prior": (ps, pe)}, "month")
    values = frame.select("channel", "period", F.col("bucket").alias("month"),
                          metric_column(metric).alias(metric))
    known = cube.where(F.col("channel").isin(list(dict.fromkeys(channels)))).select("channel").distinct()
    value_type = values.schema[metric].dataType.simpleString()
    pads = known.select("channel", F.lit("current").alias("period"),
                        F.explode(padding_months(e)).alias("month"),
                        F.lit(None).cast(value_type).alias(metric))
    return values.unionByName(pads)
