"""Reading of sales files: records with line breaks across splits, and files that differ in their columns."""

import csv
import random

import pytest

from kpiforge.sources.csv_source import SOURCE_COLUMNS, import_sales_csv, read_sales_csv

# Fields made up for the test: separators, quotes and line breaks wherever they can mislead a reader.
ODD_FIELDS = ["plain", " 0-10€", 'a "b"', '"', '""', ";", '";"', "one\ntwo", '\n"\n', ";\n;", '"\n', "\r\nx", 'x";\ny;"z', "é" * 9, ""]


def write(path, rows, columns, end="\n"):
    with open(path, "w", encoding="utf-8", newline="") as out:
        writer = csv.writer(out, delimiter=";", lineterminator=end)
        writer.writerow(columns)
        writer.writerows([row.get(column, "") for column in columns] for row in rows)


@pytest.fixture
def small_splits(spark):
    """Files are cut every 97 bytes, in the middle of most fields with line breaks."""
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_records_with_line_breaks_across_splits(spark, tmp_path, small_splits):
    rng, columns = random.Random(4), list(SOURCE_COLUMNS)
    given = {}
    for name, end in (("a.csv", "\n"), ("b.csv", "\r\n"), ("c.csv", "\n")):
        fields = ODD_FIELDS if name != "c.csv" else ["plain", "b"]
        rows = [{"Kanal": rng.choice(fields), "Einkaufspreis": rng.choice(fields), "Datum": f"2021-01-{i % 28 + 1}",
                 "Monat": rng.choice(fields), "RE2": i, "Notiz": rng.choice(fields)} for i in range(60)]
        rng.shuffle(columns)
        write(tmp_path / name, rows, [*columns, "Notiz"], end)
        given[name] = [(row["Kanal"] or None, row["Einkaufspreis"] or None, row["Datum"], row["Monat"] or None, row["RE2"]) for row in rows]
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 50
    read = read_sales_csv(spark, str(tmp_path))
    files = {}
    for row in sorted(read.collect(), key=lambda row: (row.extract_id, row.line_no)):
        files.setdefault(row.extract_id, []).append((row.channel, row.price_band, row.sale_date, row.month, int(row.profit_2)))
    assert sorted(map(repr, files.values())) == sorted(map(repr, given.values()))
    assert sorted(len(rows) for rows in files.values()) == [60, 60, 60]


def test_missing_column_and_empty_file(spark, tmp_path):
    write(tmp_path / "empty.csv", [], SOURCE_COLUMNS)
    assert import_sales_csv(spark, str(tmp_path / "empty.csv"), str(tmp_path / "aside")).count() == 0
    write(tmp_path / "short.csv", [], list(SOURCE_COLUMNS)[1:])
    with pytest.raises(ValueError, match="Kanal"):
        read_sales_csv(spark, str(tmp_path / "short.csv"))


def test_records_are_cut_once(spark, tmp_path):
    columns = list(SOURCE_COLUMNS)
    # Made-up records: equal ones, one too short, one of blanks, a repeated header, and odd channels and dates.
    rows = [("a-shop", "2021-1-2"), ("a-shop", "2021-1-2"), ("", "2021-01-02"), ("x;y", "2021-01-02"), ("b-shop", ""), ("b-shop", "2021-02-30")]
    write(tmp_path / "a.csv", [{"Kanal": channel, "Datum": day, "RE1": " 1.5 "} for channel, day in rows], columns, "\r\n")
    write(tmp_path / "b.csv", [{"Kanal": "c-shop", "Datum": "2021-03-01"}], columns[2:] + columns[:2])
    with open(tmp_path / "b.csv", "a", encoding="utf-8") as out:
        out.write(";".join(columns[2:] + columns[:2]) + "\n\n   \n2;1\n")
    imported = import_sales_csv(spark, str(tmp_path / "*.csv"), str(tmp_path / "aside"))
    assert sorted((row.channel, str(row.sale_date), str(row.profit_1)) for row in imported.collect()) == [
        ("a-shop", "2021-01-02", "1.500000"), ("a-shop", "2021-01-02", "1.500000"), ("c-shop", "2021-03-01", "None")]
    aside = spark.read.parquet(str(tmp_path / "aside")).collect()
    assert sorted((str(row.channel), str(row.sale_date), row.reason) for row in aside) == [
        ("None", "   ", "bad_date"), ("None", "2", "bad_date"), ("b-shop", "2021-02-30", "bad_date"), ("b-shop", "None", "bad_date"),
        ("x;y", "2021-01-02", "bad_channel")]
    assert imported._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
