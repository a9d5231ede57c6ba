"""The parameterised dashboard report and its building blocks.

A report is channels x (optionally) price bands x date range x grain x one or
two metrics, optionally against a prior window. It is built as one plan for
all requested series: an ``isin`` filter on the cube, one period tagging pass,
and one aggregation, so the number of shuffles does not grow with the number
of series.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.functions.metrics import DEFAULT_METRIC, finish_measures, metric_column, sum_measures, with_ratios
from kpiforge.functions.periods import as_date, bucket, prior_window
from kpiforge.operators.cube import TOTAL
from kpiforge.session import checkpointed

Windows = dict[str, tuple[Column, Column]]


def cube_slice(cube: DataFrame, channels: Sequence[str], band: str | None, start, end) -> DataFrame:
    """Cube rows of the given channels, one band (exact match) and a date range
    (both ends inclusive), all columns unchanged."""
    out = cube.where(F.col("channel").isin(list(channels)))
    if band is not None:
        out = out.where(F.col("price_band") == F.lit(band))
    return out.where(F.col("sale_date").between(as_date(start), as_date(end)))


def windows_for(start, end, comparison: str | None = None) -> Windows:
    """The current window and, with a comparison, the prior one."""
    s, e = as_date(start), as_date(end)
    out: Windows = {"current": (s, e)}
    if comparison:
        out["prior"] = prior_window(s, e, comparison)
    return out


def tag_periods(df: DataFrame, windows: Windows, date_col: str = "sale_date") -> DataFrame:
    """Keep rows inside any window and tag them with ``period``.

    One scan serves every window; a row inside two overlapping windows (a
    prior month that runs into the current one) yields one row per window.
    """
    day = F.col(date_col)
    inside = [day.between(s, e) for s, e in windows.values()]
    any_window = inside[0]
    for cond in inside[1:]:
        any_window = any_window | cond
    tags = F.array_compact(F.array(*[F.when(cond, F.lit(name))
                                      for name, cond in zip(windows, inside)]))
    return df.where(any_window).withColumn("period", F.explode(tags))


def report_frame(cube: DataFrame, channels: Sequence[str], bands: Sequence[str] | None,
                 windows: Windows, grain: str) -> DataFrame:
    """Summed measures and ratios per channel, band, period and bucket.

    With ``bands`` each listed band is its own series; without, all bands of
    the channel add up (a leaf's null-band rows included) and ``price_band`` is
    null. Ratios are recomputed from the bucket's sums.
    """
    rows = cube.where(F.col("channel").isin(list(dict.fromkeys(channels))))
    if bands:
        rows = rows.where(F.col("price_band").isin(list(dict.fromkeys(bands))))
        band_col = F.col("price_band")
    else:
        band_col = F.lit(None).cast("string")
    tagged = tag_periods(rows, windows)
    sums = (tagged.groupBy("channel", band_col.alias("price_band"), "period",
                           bucket(F.col("sale_date"), grain).alias("bucket"))
                  .agg(*sum_measures()))
    return with_ratios(sums.select("channel", "price_band", "period", "bucket",
                                   *finish_measures(sums)))


def kpi_report(cube: DataFrame, channels: Sequence[str], bands: Sequence[str] | None,
               metrics: Sequence[str], start, end, grain: str,
               comparison: str | None = None) -> DataFrame:
    """The dashboard table: keys plus one or two metric columns.

    A second metric equal to the first is ignored. Rows carry ``period``
    ('current' or 'prior') so that periods sharing a bucket never merge.
    """
    metric_names = list(dict.fromkeys(m for m in metrics if m))
    frame = report_frame(cube, channels, bands, windows_for(start, end, comparison), grain)
    return frame.select("channel", "price_band", "period", "bucket",
                        *[metric_column(m).alias(m) for m in metric_names])


def default_report(cube: DataFrame, latest: dt.date, channels: Sequence[str] | None = None,
                   metrics: Sequence[str] | None = None, start: dt.date | None = None, end: dt.date | None = None,
                   grain: str = "day", comparison: str | None = None) -> DataFrame:
    """The dashboard table for whatever the user has chosen so far.

    Without a choice it shows the company's net revenue by day, for the month
    to date. ``latest`` is the latest day with sales. A range that starts after
    its end raises ``ValueError``.
    """
    end = end or latest
    start = start or end.replace(day=1)
    if start > end:
        raise ValueError(f"the range starts on {start}, after its end on {end}")
    return kpi_report(cube, channels or [TOTAL], None, metrics or [DEFAULT_METRIC], start, end, grain, comparison)


def position_in(values: Sequence[str], col: Column) -> Column:
    """1-based position of ``col`` in the literal list ``values`` (first match)."""
    return F.array_position(F.array(*[F.lit(v) for v in dict.fromkeys(values)]), col).cast("int")


def number_rows(df: DataFrame, series_keys: list[str], order_col: str, name: str = "seq") -> DataFrame:
    """Number rows from 1 in (series_keys, order_col) order without one global sort.

    Rows are numbered within each series by a window partitioned by series;
    each series' offset comes from a prefix sum over the small table of series
    sizes (one row per series), joined back by broadcast. ``df`` (report-sized)
    is checkpointed first, since it is read twice.
    """
    df = checkpointed(df)
    w_in = Window.partitionBy(*series_keys).orderBy(order_col)
    local = df.withColumn("_n", F.row_number().over(w_in))
    sizes = df.groupBy(*series_keys).agg(F.count(F.lit(1)).alias("_size"))
    w_all = Window.orderBy(*series_keys).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*series_keys,
                           F.coalesce(F.sum("_size").over(w_all), F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), series_keys)
                 .withColumn(name, (F.col("_offset") + F.col("_n")).cast("int"))
                 .drop("_n", "_offset"))


def multi_series_report(cube: DataFrame, channels: Sequence[str], bands: Sequence[str] | None,
                        metrics: Sequence[str], start, end, grain: str, comparison: str | None = None) -> DataFrame:
    """The dashboard table for several channels and bands, in the order asked:
    channels as listed, then bands as listed, then the prior period before the
    current one, then buckets ascending (``seq``)."""
    rep = kpi_report(cube, channels, bands, metrics, start, end, grain, comparison)
    rep = rep.withColumns({"_ch": position_in(channels, F.col("channel")),
                           "_band": position_in(bands, F.col("price_band")) if bands else F.lit(0),
                           "_period": position_in(["prior", "current"], F.col("period"))})
    return number_rows(rep, ["_ch", "_band", "_period"], "bucket").drop("_ch", "_band", "_period")
