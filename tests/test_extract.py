import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kpiforge.sources.extract import fact_from_lines, read_extract_lines, rejected_from_lines
from kpiforge.sources.csv_source import read_sales_csv
from tests.conftest import EDGE_CSV, line


def test_sale_date_validity_and_reasons(make_lines):
    rows = [
        line("a-shop", " 0-10€", "2021-3-7", line_no=1),
        line("a-shop", " 0-10€", "2021-02-30", line_no=2),
        line("a-shop", " 0-10€", " 2021-03-07", line_no=3),
        line("a-shop", " 0-10€", "31.12.2021", line_no=4),
        line("a-shop", " 0-10€", "20190704", line_no=5),
        line("a-shop", " 0-10€", "", line_no=6),
        line("a-shop", " 0-10€", None, line_no=7),
        line("a-shop", " 0-10€", "2021-03-07 ", line_no=8),
        line("a-shop;10-25€;2021-03-07", " 0-10€", "2021-03-07", line_no=9),
        line("a-shop;x", " 0-10€", "NaT", line_no=10),
        line("a-shop", " 0-10€", "2020-02-29", line_no=11),
    ]
    lines = make_lines(rows)
    fact = {r.line_no: r.sale_date for r in fact_from_lines(lines).collect()}
    assert fact == {1: dt.date(2021, 3, 7), 11: dt.date(2020, 2, 29)}
    reasons = {r.line_no: r.reason for r in rejected_from_lines(lines).collect()}
    assert reasons == {2: "bad_date", 3: "bad_date", 4: "bad_date", 5: "bad_date", 6: "bad_date",
                       7: "bad_date", 8: "bad_date", 9: "bad_channel", 10: "bad_date"}


def test_rounding_repeats_and_nulls(make_lines):
    rows = [
        line("a-shop", " 0-10€", "2021-01-01", orders=2.5, items=-0.5, bundles=3.5, revenue=1.0000005,
             cogs=None, line_no=1),
        line("a-shop", " 0-10€", "2021-01-01", orders=2.5, items=-0.5, bundles=3.5, revenue=1.0000005,
             cogs=None, line_no=1),
        line("a-shop", None, "2021-01-01", line_no=2),
    ]
    out = sorted(fact_from_lines(make_lines(rows)).collect(), key=lambda r: r.line_no)
    assert len(out) == 2
    first = out[0]
    assert (first.order_count, first.item_count, first.bundle_count) == (2, 0, 4)
    assert first.net_revenue == Decimal("1.000001")
    assert first.cogs is None
    assert out[1].price_band is None


def test_every_line_is_in_fact_or_quarantine(spark, odd_dir):
    lines = read_extract_lines(spark, odd_dir)
    keys = lines.select("extract_id", "line_no").distinct()
    fact = fact_from_lines(lines).select("extract_id", "line_no")
    rejected = rejected_from_lines(lines).select("extract_id", "line_no")
    assert fact.join(rejected, ["extract_id", "line_no"]).count() == 0
    assert fact.count() + rejected.count() == keys.count()


def test_missing_column_fails(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/daily_sales.parquet").drop("line_no") \
        .write.parquet(str(tmp_path / "daily_sales.parquet"))
    with pytest.raises(ValueError, match="line_no"):
        read_extract_lines(spark, str(tmp_path))


def test_csv_import_keeps_band_spaces_and_numbers_lines(spark, tmp_path):
    path = tmp_path / "sales.csv"
    path.write_text(EDGE_CSV, encoding="utf-8")
    lines = read_sales_csv(spark, str(path), "2019-02-01 00:00:00").orderBy("line_no").collect()
    assert [r.line_no for r in lines] == list(range(1, 11))
    assert lines[0].price_band == " 0- 5€"
    assert lines[8].price_band is None
    assert lines[2].order_count == 2.5
    assert len({r.extract_id for r in lines}) == 1


def test_csv_import_requires_columns(spark, tmp_path):
    path = tmp_path / "short.csv"
    path.write_text("Kanal;Datum\na-shop;2019-01-01\n", encoding="utf-8")
    with pytest.raises(ValueError, match="Einkaufspreis"):
        read_sales_csv(spark, str(path))


def test_ingest_writes_partitioned_fact_and_quarantine(spark, small_dir, tmp_path):
    from kpiforge.sources.extract import ingest
    lines = read_extract_lines(spark, small_dir)
    fact = ingest(spark, lines, str(tmp_path / "fact"), str(tmp_path / "quarantine"))
    assert fact.count() == fact_from_lines(lines).count()
    months = {p.name for p in (tmp_path / "fact").iterdir() if p.name.startswith("sale_month=")}
    assert months and all(len(m) == len("sale_month=2024-01") for m in months)
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == rejected_from_lines(lines).count()
    assert fact.where(F.col("sale_date").isNull()).count() == 0
