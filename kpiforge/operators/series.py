"""Report results as chart series, and differences between series.

A series is one channel, band, metric and period: ordered (bucket, value)
points. Differences pair two series point by point, either by offset from
each window's start (gaps never shift the pairing) or by position (the n-th
point of each, as the original charts paired them). Both are left joins from
the first series: a point without a partner gets nulls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.functions.metrics import COUNTS, MONEY, metric_column
from kpiforge.session import checkpointed


def bucket_offset(bucket_col: Column, window_start: Column, grain: str) -> Column:
    """Number of buckets between the window's first bucket and ``bucket_col``."""
    if grain == "day":
        return F.datediff(bucket_col, window_start).cast("int")
    months = F.months_between(bucket_col, F.trunc(window_start, "month")).cast("int")
    if grain == "month":
        return months
    if grain == "quarter":
        return F.floor(F.months_between(bucket_col, F.trunc(window_start, "quarter")) / 3).cast("int")
    if grain == "year":
        return (F.year(bucket_col) - F.year(window_start)).cast("int")
    raise ValueError(f"unknown grain {grain!r}")


def percent_change(new: Column, base: Column) -> Column:
    """100 * (new - base) / base, unrounded; the divisor keeps its sign; null on 0."""
    return F.try_divide((new - base) * 100, base).cast("double")


def align_periods(frame: DataFrame, value: Column, keys: list[str], starts: dict[str, Column],
                  grain: str, align: str = "offset") -> DataFrame:
    """Pair each current point with the prior point at the same offset or position.

    ``frame`` has ``period`` and ``bucket`` plus ``keys`` naming a series;
    ``starts`` gives each period's window start. Returns one row per current
    point: keys, bucket, the alignment column (``align_key``), ``cur_value``
    and ``prior_value``. Both periods are read in one pass and paired by a
    grouping on (keys, alignment), not by a self-join.
    """
    pts = frame.select(*keys, "period", "bucket", value.alias("value"))
    if align == "offset":
        start = F.when(F.col("period") == "current", starts["current"]).otherwise(starts["prior"])
        pts = pts.withColumn("align_key", bucket_offset(F.col("bucket"), start, grain))
    elif align == "position":
        w = Window.partitionBy(*keys, "period").orderBy("bucket")
        pts = pts.withColumn("align_key", F.row_number().over(w).cast("int"))
    else:
        raise ValueError("align must be 'offset' or 'position'")
    return pair_by_key(pts, keys, "align_key", "period", "current", "prior", "cur_value", "prior_value")


def pair_by_key(points: DataFrame, keys: list[str], pair_key: str, side_col: str, left: str, right: str,
                left_name: str, right_name: str) -> DataFrame:
    """Pair ``left`` and ``right`` points (told apart by ``side_col``) sharing
    ``keys`` and ``pair_key`` with one grouping; rows without a left point are
    dropped, a missing right point gives null. Null-safe on the keys."""
    is_left = F.col(side_col) == left
    is_right = F.col(side_col) == right
    paired = (points.groupBy(*keys, pair_key)
                    .agg(F.max(F.when(is_left, F.col("bucket"))).alias("bucket"),
                         F.max(F.when(is_left, F.lit(True))).alias("_has_left"),
                         F.max(F.when(is_left, F.col("value"))).alias(left_name),
                         F.max(F.when(is_right, F.col("value"))).alias(right_name)))
    return paired.where(F.col("_has_left")).drop("_has_left")


def pair_series(frame: DataFrame, value: Column, dim: str, first: str, second: str,
                keys: Sequence[str] = ()) -> DataFrame:
    """Pair the first series (``dim == first``) with the second on ``bucket``.

    One row per bucket of the first series; ``second_value`` is null where the
    second series has no point. One pass, paired by grouping on the bucket.
    """
    keys = list(keys)
    pts = (frame.where(F.col(dim).isin(first, second))
                .select(*keys, F.col(dim).alias("_side"), F.col("bucket").alias("_b"), "bucket",
                        value.alias("value")))
    out = pair_by_key(pts, keys, "_b", "_side", first, second, "first_value", "second_value")
    return out.drop("_b")


def dense_number(df: DataFrame, order_cols: list[str], name: str) -> DataFrame:
    """Number the distinct values of ``order_cols`` from 1 in ascending order.

    ``df`` is checkpointed first (it is report-sized), so the rows are
    computed once although they are read twice. The distinct keys (one per
    series) form a small table; only it is ordered globally, then it is joined
    back by broadcast.
    """
    df = checkpointed(df)
    keys = df.select(*order_cols).distinct()
    numbered = keys.withColumn(name, F.row_number().over(Window.orderBy(*order_cols)).cast("int"))
    return df.join(F.broadcast(numbered), order_cols)


def long_series(frame: DataFrame, channels: Sequence[str], metrics: Sequence[str],
                bands: Sequence[str] | None = None) -> DataFrame:
    """Long-format series from a report frame: one row per series and bucket.

    ``series_name`` joins channel, band (when banded), metric and period with
    '-'; ``series_order`` runs over channels as listed, then bands, then
    metrics as listed, then current before prior; ``position`` numbers a
    series' points by ascending bucket.
    """
    metric_names = list(dict.fromkeys(m for m in metrics if m))
    channel_list = list(dict.fromkeys(channels))
    stacked = frame.select(
        "channel", "price_band", "period", "bucket",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.lit(i + 1).alias("metric_pos"),
                                     metric_column(m).cast("double").alias("value"))
                            for i, m in enumerate(metric_names)])).alias("m"))
    stacked = stacked.select("channel", "price_band", "period", "bucket", "m.*")
    ch_pos = F.array_position(F.array(*[F.lit(c) for c in channel_list]), F.col("channel"))
    stacked = (stacked
               .withColumn("_o1", ch_pos)
               .withColumn("_o2", F.array_position(F.array(*[F.lit(b) for b in dict.fromkeys(bands)]),
                                                   F.col("price_band")) if bands else F.lit(0))
               .withColumn("_o3", F.col("metric_pos"))
               .withColumn("_o4", F.when(F.col("period") == "current", 0).otherwise(1)))
    name = F.concat_ws("-", "channel", "price_band", "metric", "period")
    numbered = dense_number(stacked, ["_o1", "_o2", "_o3", "_o4"], "series_order")
    w = Window.partitionBy("_o1", "_o2", "_o3", "_o4").orderBy("bucket")
    return numbered.select(name.alias("series_name"), "series_order", "bucket",
                           F.row_number().over(w).cast("int").alias("position"), "value")


def value_range(values: DataFrame, value_col: str = "value") -> DataFrame:
    """Padded low and high over all values, to scale one shared axis:
    high = 1.1 * max; low = 1.1 * min when min < 0, else 0.6 * min."""
    agg = values.agg(F.min(F.col(value_col).cast("double")).alias("lo"),
                     F.max(F.col(value_col).cast("double")).alias("hi"))
    return agg.select(F.when(F.col("lo") < 0, F.col("lo") * 1.1).otherwise(F.col("lo") * 0.6).alias("low"),
                      (F.col("hi") * 1.1).alias("high"))


def report_value_range(frame: DataFrame, metric1: str, metric2: str | None = None) -> DataFrame:
    """Shared axis range over every value of one or two metrics of a report
    frame. Two metrics share an axis only when both are money totals or both
    are counts; otherwise low and high are null."""
    metrics = list(dict.fromkeys(m for m in (metric1, metric2) if m))
    values = frame.select(F.explode(F.array(*[metric_column(m).cast("double") for m in metrics])).alias("value"))
    out = value_range(values)
    if same_scale(metric1, metric2):
        return out
    return out.select(F.lit(None).cast("double").alias("low"), F.lit(None).cast("double").alias("high"))


def same_scale(metric1: str, metric2: str | None) -> bool:
    """Whether two metrics share an axis: both money totals or both counts."""
    m2 = metric2 or metric1
    return (metric1 in MONEY and m2 in MONEY) or (metric1 in COUNTS and m2 in COUNTS)

