"""Jobs without a reference query, checked against brute-force computations
on collected small results."""

import datetime as dt
import glob
import os
from decimal import Decimal

import pandas as pd

from kpiforge.operators.kpi import kpi_by_grain
from kpiforge.operators.report import report_frame, windows_for
from kpiforge.operators.series import report_value_range
from kpiforge.plans import common, insights


def test_quantiles_are_values_within_the_rank_bound(spark, small_dir):
    got = {r.channel: r for r in insights.daily_revenue_quantiles(spark, small_dir).collect()}
    daily = kpi_by_grain(common.cube(spark, small_dir), "day").select("channel", "net_revenue").toPandas()
    for channel, part in daily.groupby("channel"):
        values = sorted(part["net_revenue"])
        n = len(values)
        row = got[channel]
        assert row.days == n
        for q, v in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (channel, q, v)
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (channel, q, v, ranks, n)


def _request_rows(spark, base_dir):
    return {r.request_id: r for r in common.report_requests(spark, base_dir).collect()}


def test_value_range_needs_one_scale(spark, edge_cube):
    frame = report_frame(edge_cube, ["a-shop"], None, windows_for(dt.date(2019, 1, 1), dt.date(2019, 1, 3)), "day")
    both_money = report_value_range(frame, "net_revenue", "profit_2").first()
    assert both_money.high is not None
    mixed = report_value_range(frame, "net_revenue", "order_count").first()
    assert mixed.low is None and mixed.high is None
