from decimal import Decimal

from pyspark.sql import functions as F

from kpiforge.operators.board import board_report
from kpiforge.operators.report import multi_series_report, report_frame, windows_for
from kpiforge.operators.series import align_periods, long_series, pair_series, percent_change, value_range

D = Decimal


def _diffs(edge_cube, align):
    windows = windows_for("2019-01-01", "2019-01-03", "prior_year")
    frame = report_frame(edge_cube, ["a-shop"], [" 0- 5€"], windows, "day")
    starts = {k: v[0] for k, v in windows.items()}
    paired = align_periods(frame, F.col("net_revenue"), ["channel", "price_band"], starts, "day", align)
    out = paired.select("bucket", (F.col("cur_value") - F.col("prior_value")).alias("abs"),
                        percent_change(F.col("cur_value"), F.col("prior_value")).alias("pct"))
    return {r.bucket.isoformat(): (r.abs, r.pct) for r in out.collect()}


def test_offset_alignment_leaves_gaps_unpaired(edge_cube):
    assert _diffs(edge_cube, "offset") == {
        "2019-01-01": (D("20.00"), 25.0), "2019-01-02": (None, None), "2019-01-03": (D("25.00"), 50.0)}


def test_position_alignment_pairs_nth_points(edge_cube):
    assert _diffs(edge_cube, "position") == {
        "2019-01-01": (D("20.00"), 25.0), "2019-01-02": (D("-30.00"), -60.0), "2019-01-03": (None, None)}


def test_board_report_pads_the_rest_of_the_year(edge_cube):
    rows = board_report(edge_cube, ["a-shop"], "order_count", "2019-01-01", "2019-01-03").collect()
    got = sorted((r.period, r.month.isoformat(), r.order_count) for r in rows)
    assert ("prior", "2018-01-01", 3) in got
    assert ("current", "2019-01-01", 6) in got
    pads = [g for g in got if g[0] == "current" and g[2] is None]
    assert [p[1] for p in pads] == [f"2019-{m:02d}-01" for m in range(2, 13)]
    assert len(got) == 13


def test_pairing_neighbouring_series_and_value_range(spark, edge_cube):
    frame = report_frame(edge_cube, ["a-shop", "a-mkt1"], None, windows_for("2019-01-01", "2019-01-03"), "day")
    paired = pair_series(frame, F.col("net_revenue"), "channel", "a-shop", "a-mkt1").collect()
    got = {r.bucket.isoformat(): (r.first_value, r.second_value) for r in paired}
    assert got == {"2019-01-01": (D("400.00"), D("1.00")), "2019-01-02": (D("20.00"), None),
                   "2019-01-03": (D("75.00"), None)}
    vr = value_range(spark.createDataFrame([(5.0,), (10.0,)], "value double")).first()
    assert (round(vr.low, 9), round(vr.high, 9)) == (3.0, 11.0)
    neg = value_range(spark.createDataFrame([(-5.0,), (10.0,)], "value double")).first()
    assert (round(neg.low, 9), round(neg.high, 9)) == (-5.5, 11.0)


def test_long_series_names_and_order(edge_cube):
    windows = windows_for("2019-01-01", "2019-01-03", "prior_year")
    frame = report_frame(edge_cube, ["a-mkt1", "a-shop"], None, windows, "month")
    out = long_series(frame, ["a-shop", "a-mkt1"], ["net_revenue", "order_count"]).collect()
    order = sorted({(r.series_order, r.series_name) for r in out})
    assert order == [(1, "a-shop-net_revenue-current"), (2, "a-shop-net_revenue-prior"),
                     (3, "a-shop-order_count-current"), (4, "a-shop-order_count-prior"),
                     (5, "a-mkt1-net_revenue-current"), (6, "a-mkt1-order_count-current")]


def test_multi_series_numbering_follows_request_order(edge_cube):
    rep = multi_series_report(edge_cube, ["a-shop", "TOTAL"], [" 5-20€", " 0- 5€"], ["net_revenue"],
                              "2019-01-01", "2019-01-03", "day")
    got = [(r.seq, r.channel, r.price_band, r.bucket.isoformat()) for r in rep.orderBy("seq").collect()]
    assert got == [(1, "a-shop", " 5-20€", "2019-01-01"), (2, "a-shop", " 0- 5€", "2019-01-01"),
                   (3, "a-shop", " 0- 5€", "2019-01-02"), (4, "a-shop", " 0- 5€", "2019-01-03"),
                   (5, "TOTAL", " 5-20€", "2019-01-01"), (6, "TOTAL", " 0- 5€", "2019-01-01"),
                   (7, "TOTAL", " 0- 5€", "2019-01-02"), (8, "TOTAL", " 0- 5€", "2019-01-03")]


def test_prior_rows_stand_before_current_ones(edge_cube):
    rows = multi_series_report(edge_cube, ["a-mkt1", "a-shop"], [" 5-20€", " 0- 5€"], ["order_count"],
                               "2019-01-01", "2019-01-02", "day", "prior_year").orderBy("seq").collect()
    assert [(r.channel, r.price_band, r.period, r.bucket.isoformat()) for r in rows] == [
        ("a-mkt1", " 0- 5€", "current", "2019-01-01"), ("a-shop", " 5-20€", "current", "2019-01-01"),
        ("a-shop", " 0- 5€", "prior", "2018-01-01"), ("a-shop", " 0- 5€", "current", "2019-01-01"),
        ("a-shop", " 0- 5€", "current", "2019-01-02")]
    assert [r.seq for r in rows] == [1, 2, 3, 4, 5]
