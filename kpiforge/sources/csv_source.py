"""Import of ';'-separated daily sales files with German column headers.

The finance system can also export its daily sales as text files with a header
line. They are read as text, columns are picked by header name (order does not
matter, extra columns are dropped, a missing one is an error), renamed to the
extract-line names and cast, so the result feeds the same validation and
fact building as the Parquet extracts.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.session import broadcast_if_small, checkpointed
from kpiforge.sources.extract import (EXTRACT_LINE_SCHEMA, RAW_MEASURES, is_valid_line, parsed_sale_date,
                                      rejection_reason, typed_measure)

# Header names of the source file and the extract-line column each becomes.
SOURCE_COLUMNS = {
    "Kanal": "channel",
    "Einkaufspreis": "price_band",
    "Datum": "sale_date",
    "Jahr": "year",
    "Quartal": "quarter",
    "Monat": "month",
    "Wochentag": "weekday",
    "Anzahl Bestellungen": "order_count",
    "Wareneinsatz": "cogs",
    "Anzahl Artikelstück": "item_count",
    "Anzahl Bundle": "bundle_count",
    "Nettoumsatz": "net_revenue",
    "RE1": "profit_1",
    "RE2": "profit_2",
}


_TEXT = ("channel", "price_band", "sale_date", "quarter", "month", "weekday")
# A field in quotes can hold the separator, a doubled quote or a line break; blanks belong to the field.
CSV_FORMAT = {"header": "true", "sep": ";", "encoding": "UTF-8", "quote": '"', "escape": '"', "emptyValue": "",
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


# A quote that opens or closes a field, once doubled quotes are gone.
_FIELD_QUOTE = '(?:^|(?<=;))"|"(?=;|$)'


def _file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines as they stand in the files: each has its file, the start of its split there, and a number that rises in the split.

    ``_odd`` is 1 where a line changes between inside and outside of quotes.
    """
    quotes = F.when(F.contains("value", F.lit('"')), F.regexp_count(F.replace("value", F.lit('""'), F.lit("")), F.lit(_FIELD_QUOTE))).otherwise(0)
    return spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_n"), (quotes % 2).alias("_odd"))


def _rejoined(lines: DataFrame) -> DataFrame:
    """Records of files in which fields hold line breaks.

    Splits are counted first: the number of changes before a split tells whether it begins inside quotes, so that every
    split is read by itself, also where its edge lies within a field. Only lines of records with line breaks are grouped.
    """
    splits = lines.groupBy("_file", "_split").agg(F.sum("_odd").alias("changes"))
    earlier = Window.partitionBy("_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("_file", "_split", F.coalesce(F.sum("changes").over(earlier), F.lit(0)).alias("_before"))
    above = Window.partitionBy("_file", "_split").orderBy("_n").rowsBetween(Window.unboundedPreceding, -1)
    placed = (lines.join(splits, ["_file", "_split"])
                   .withColumn("_changes", F.col("_before") + F.coalesce(F.sum("_odd").over(above), F.lit(0))))
    whole = (F.col("_changes") % 2 == 0) & (F.col("_odd") == 0)
    parts = F.array_sort(F.collect_list(F.struct("_split", "_n", "value")))
    # A record begins at an even number of changes and goes on at the next one.
    broken = (placed.where(~whole).groupBy("_file", F.floor(F.col("_changes") / 2)).agg(parts.alias("parts"))
                    .select(F.array_join("parts.value", "\n").alias("value"), "_file",
                            F.col("parts")[0]["_split"].alias("_split"), F.col("parts")[0]["_n"].alias("_n")))
    return placed.where(whole).select(broken.columns).unionByName(broken)


def _records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the files with typed extract-line columns, and each one's place: ``_file``, ``_split``, ``_n``.

    Large files are read by many tasks. Nothing is shuffled but files with line breaks in fields.
    """
    lines = _file_lines(spark, path)
    files = checkpointed(lines.groupBy("_file").agg(F.min_by("value", F.struct("_split", "_n")).alias("_header"),
                                                    (F.max("_odd") == 1).alias("_broken")))
    # One row for each layout of columns, and for each of these with and without line breaks in fields.
    layouts = files.select("_header", "_broken").distinct().collect()
    headers = {row["_header"]: next(csv.reader([row["_header"].rstrip("\r")], delimiter=";"), []) for row in layouts}
    for names in headers.values():
        missing = [c for c in SOURCE_COLUMNS if c not in names]
        if missing:
            raise ValueError(f"{path} lacks required column(s): {', '.join(missing)}")
    files = broadcast_if_small(files)
    records = lines.select("value", "_file", "_split", "_n")
    if any(row["_broken"] for row in layouts):
        headed = lines.join(files, "_file").where("value <> _header")
        records = headed.where("NOT _broken").select(records.columns).unionByName(_rejoined(headed.where("_broken")))

    width = max(map(len, headers.values()), default=len(SOURCE_COLUMNS))
    text = F.when(F.endswith("value", F.lit("\r")), F.regexp_replace("value", r"\r\z", "")).otherwise(F.col("value"))
    quoted = F.from_csv(text, ", ".join(f"c{i} string" for i in range(width)), CSV_FORMAT | {"header": "false"})
    # Few records have quotes; the others are cut at each separator, which is much faster.
    fields = F.when(F.contains(text, F.lit('"')), F.array(*[quoted[f"c{i}"] for i in range(width)])).otherwise(F.split(text, ";"))
    # Records are cut before they meet their header. Conditions on fields need both, so that they use the fields as cut here.
    parsed = (records.where(text != "").withColumn("fields", fields)
                     .join(files.select("_file", "_header"), "_file").where("value <> _header"))

    def field(source: str) -> Column:
        """The field below the header ``source``, wherever a file has it."""
        found = F.lit(None).cast("string")
        for header, names in headers.items():
            found = F.when(F.col("_header") == header, F.get("fields", names.index(source))).otherwise(found)
        return F.nullif(found, F.lit(""))

    types = {f.name: f.dataType for f in EXTRACT_LINE_SCHEMA.fields}
    return parsed.select(*[(field(src) if dst in _TEXT else F.trim(field(src)).cast(types[dst])).alias(dst)
                           for src, dst in SOURCE_COLUMNS.items()], "_file", "_split", "_n")


def read_sales_csv(spark: SparkSession, path: str, extracted_at: str | None = None) -> DataFrame:
    """Read one or more ';'-separated sales files as extract lines.

    Each file is one extract: ``extract_id`` is a stable hash of its path and
    ``line_no`` the record's number in the file, from 1. Cells keep their
    white space (a band label's leading space belongs to it). A field that
    holds a quote, a ';' or a line break is in quotes. Files may differ in the
    order of their columns.
    """
    records = _records(spark, path)
    earlier = Window.partitionBy("_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (records.groupBy("_file", "_split").agg(F.count("*").alias("size"))
                     .select("_file", "_split", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("_before")))
    number = F.col("_before") + F.row_number().over(Window.partitionBy("_file", "_split").orderBy("_n"))
    when = F.to_timestamp(F.lit(extracted_at)) if extracted_at else F.current_timestamp()
    return records.join(splits, ["_file", "_split"]).select(
        *SOURCE_COLUMNS.values(), F.xxhash64("_file").alias("extract_id"), number.cast("int").alias("line_no"),
        when.alias("extracted_at"))


def import_sales_csv(spark: SparkSession, path: str, quarantine_path: str) -> DataFrame:
    """Typed daily sales of all valid records below ``path``; the others are written to ``quarantine_path`` with the
    reason. Every record counts, equal ones too, so that no record needs a number."""
    records = _records(spark, path)
    reason = rejection_reason(F.col("sale_date"), F.col("channel"))
    records.withColumn("reason", reason).where(F.col("reason").isNotNull()).write.parquet(quarantine_path)
    return (records.where(is_valid_line(F.col("sale_date"), F.col("channel")))
                   .select("channel", "price_band", parsed_sale_date(F.col("sale_date")).alias("sale_date"),
                           *[typed_measure(m) for m in RAW_MEASURES]))
