"""Repair of lines, import of files, and reports without a choice, on made-up rows."""

import datetime as dt

import pytest

from kpiforge.operators.repair import beyond_repair, repaired_fact, repaired_lines
from kpiforge.operators.report import default_report
from kpiforge.sources.csv_source import SOURCE_COLUMNS, import_sales_csv
from kpiforge.sources.extract import EXTRACT_LINE_SCHEMA


def line(number, channel, band, date):
    given = {"channel": channel, "price_band": band, "sale_date": date, "extract_id": 1, "line_no": number, "order_count": 2.5}
    return tuple(given.get(name) for name in EXTRACT_LINE_SCHEMA.names)


def test_repair(spark):
    lines = [line(1, "a-shop", " 0-5€", "2024-02-29"), line(2, " A-Shop ;7;8", "0-5€ ", "29.2.2024"),
             line(3, "TWIN", None, " 20240229 "), line(4, "Twin", "5-9€", "2024-2-29"), line(5, "x;y", "5-9€", "2024-02-29"),
             line(6, "a-shop", "5-9€", "30.2.2024"), line(7, "new", "?", "2024-02-29")]
    repaired = repaired_lines(spark.createDataFrame(lines * 2, EXTRACT_LINE_SCHEMA),
                              spark.createDataFrame([("a-shop",), ("twin",), ("Twin",), (None,)], "channel string"),
                              spark.createDataFrame([(" 0-5€",), ("5-9€",)], "price_band string"))
    got = {r.line_no: (r.channel, r.price_band, r.sale_date, r.repaired) for r in repaired_fact(repaired).collect()}
    day = dt.date(2024, 2, 29)
    assert got == {1: ("a-shop", " 0-5€", day, False), 2: ("a-shop", " 0-5€", day, True), 3: ("TWIN", None, day, True),
                   4: ("Twin", "5-9€", day, False), 7: ("new", "?", day, False)}
    assert {r.line_no: r.reason for r in beyond_repair(repaired).collect()} == {5: "bad_channel", 6: "bad_date"}


def test_import_reads_columns_by_name(spark, tmp_path):
    names = [*reversed(SOURCE_COLUMNS), "Notiz"]
    given = {"Kanal": '"a ""b""\nc"', "Einkaufspreis": " 0-5€", "Datum": "2024-1-2", "Nettoumsatz": "0.1234567", "Anzahl Bestellungen": "2.5"}
    records = [given, given, given | {"Kanal": '"a;1"'}, given | {"Datum": "", "Einkaufspreis": ""}]
    text = "\n".join(";".join(row) for row in [names, *[[r.get(name, "") for name in names] for r in records]])
    (tmp_path / "sales.csv").write_text(text + "\n", encoding="utf-8")
    got = import_sales_csv(spark, str(tmp_path / "sales.csv"), str(tmp_path / "aside")).collect()
    assert [(r.channel, r.price_band, r.sale_date, r.order_count, str(r.net_revenue), r.cogs) for r in got] == [
        ('a "b"\nc', " 0-5€", dt.date(2024, 1, 2), 2, "0.123457", None)] * 2
    aside = spark.read.parquet(str(tmp_path / "aside")).collect()
    assert sorted((r.reason, r.price_band) for r in aside) == [("bad_channel", " 0-5€"), ("bad_date", None)]
    (tmp_path / "short.csv").write_text("Kanal;Datum\na;b\n", encoding="utf-8")
    with pytest.raises(ValueError, match="Einkaufspreis"):
        import_sales_csv(spark, str(tmp_path / "short.csv"), str(tmp_path / "other"))


def test_report_without_a_choice(edge_cube):
    shown = default_report(edge_cube, dt.date(2019, 1, 2)).collect()
    assert {(r.channel, r.bucket.day, r.period) for r in shown} == {("TOTAL", 1, "current"), ("TOTAL", 2, "current")}
    with pytest.raises(ValueError, match="after its end"):
        default_report(edge_cube, dt.date(2019, 1, 2), start=dt.date(2019, 1, 3))
