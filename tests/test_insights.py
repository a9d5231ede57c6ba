"""Margin trend and price drift on a few lines with hand-worked results."""

from kpiforge.operators.cube import build_cube
from kpiforge.operators.insights import band_price_drift, margin_trend
from kpiforge.operators.kpi import kpi_by_grain, kpi_by_price_band
from kpiforge.sources.extract import fact_from_lines
from tests.conftest import line


def _cube(spark, make_lines):
    months = [("2020-11-05", 100.0, 50.0, 4.0), ("2020-12-05", 50.0, 40.0, 0.0), ("2021-02-05", 50.0, 10.0, 2.0)]
    lines = make_lines([line("x-shop", "A", day, revenue=revenue, cogs=cost, items=items, line_no=i)
                        for i, (day, revenue, cost, items) in enumerate(months)])
    return build_cube(fact_from_lines(lines), spark.createDataFrame([], "group_name string, channel string"))


def test_margin_trend_skips_missing_months(spark, make_lines):
    rows = margin_trend(kpi_by_grain(_cube(spark, make_lines), "month")).where("channel = 'x-shop'").orderBy("month").collect()
    assert [(r.margin_pct, r.rolling_margin_pct) for r in rows] == [(50.0, 50.0), (20.0, 40.0), (80.0, 50.0)]


def test_price_drift(spark, make_lines):
    bands = spark.createDataFrame([("B", 0.0, 1.0)], "price_band string, lower_eur double, upper_eur double")
    kpis = kpi_by_price_band(_cube(spark, make_lines).where("channel = 'TOTAL'"))
    rows = band_price_drift(kpis, bands).orderBy("month").collect()
    assert [(r.item_count, r.revenue_per_item, r.cost_per_item, r.lower_eur) for r in rows] == [
        (4, 25.0, 12.5, None), (0, None, None, None), (2, 25.0, 5.0, None)]
