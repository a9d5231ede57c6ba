import glob
import os

import pytest
from pyspark.sql import functions as F

from kpiforge.functions.formatting import count_text, euro_text, percent_text, two_decimals
from kpiforge.functions.periods import period_label
from kpiforge.operators.report import multi_series_report
from kpiforge.sources.export import write_csv_parts, write_single_csv


def test_report_csv_bytes(edge_cube, tmp_path):
    rep = multi_series_report(edge_cube, ["a-shop"], [" 0- 5€"], ["net_revenue", "order_count"],
                              "2018-12-01", "2019-01-31", "day")
    lines = rep.select(F.col("seq").alias("line_no"), "channel", "price_band",
                       period_label(F.col("bucket"), "day").alias("label"),
                       two_decimals(F.col("net_revenue")).alias("net_revenue"),
                       count_text(F.col("order_count")).alias("order_count"))
    write_single_csv(lines.limit(1), str(tmp_path), "line_no")
    path = write_single_csv(lines, str(tmp_path), "line_no")
    assert {name for name in os.listdir(tmp_path) if name[0] != "."} == {"sales.csv", "report.csv"}
    with open(path, encoding="utf-8") as f:
        text = f.read()
    assert text.splitlines() == [
        "channel,price_band,label,net_revenue,order_count",
        "a-shop, 0- 5€,01/01/2019,100.00,2",
        "a-shop, 0- 5€,02/01/2019,20.00,1",
        "a-shop, 0- 5€,03/01/2019,75.00,1",
    ]


def test_stopped_export_leaves_the_one_before(spark, tmp_path, monkeypatch):
    old, new = (spark.createDataFrame([(1, text)], "line_no int, v string") for text in ("old", "new"))
    path = write_single_csv(old, str(tmp_path), "line_no")

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr("kpiforge.sources.export.publish_file", stop)
        with pytest.raises(InterruptedError):
            write_single_csv(new, str(tmp_path), "line_no")
    assert [row.v for row in spark.read.csv(path, header=True).collect()] == ["old"]
    write_single_csv(new, str(tmp_path), "line_no")
    assert [row.v for row in spark.read.csv(path, header=True).collect()] == ["new"]


def test_display_text(spark):
    row = spark.createDataFrame([(1234.5, -450.0, 12, None)], "a double, m double, c long, n double").select(
        euro_text(F.col("a")).alias("a"), percent_text(F.col("m")).alias("m"),
        count_text(F.col("c")).alias("c"), euro_text(F.col("n")).alias("n")).first()
    assert (row.a, row.m, row.c, row.n) == ("1234.50€", "-450.00%", "12", None)


def test_large_export_keeps_order_across_part_files(spark, tmp_path):
    lines = spark.range(1, 2001).select(F.col("id").alias("line_no"), (F.col("id") * 3).cast("string").alias("v"))
    folder = write_csv_parts(lines.repartition(5), str(tmp_path), "line_no")
    values = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*.csv"))):
        with open(part, encoding="utf-8") as f:
            values += [int(x) for x in f.read().splitlines()[1:]]
    assert values == [3 * i for i in range(1, 2001)]
