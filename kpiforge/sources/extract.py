"""Ingestion of delivered extract lines into the typed daily sales fact.

An extract line is identified by ``(extract_id, line_no)``; repeated copies of a
line (re-delivered files, repeated lines) are identical and count once. A line
is valid when ``sale_date`` is text ``yyyy-M-d`` naming a real calendar day and
``channel`` holds no ``;`` (a whole record mis-parsed into one field). Valid
lines become the fact; the others go to a quarantine table with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiforge.functions.metrics import COUNTS
from kpiforge.sources.tables import conform, read_table

# Declared schema of the raw extract lines.
EXTRACT_LINE_SCHEMA = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("price_band", T.StringType()),
    T.StructField("sale_date", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("weekday", T.StringType()),
    T.StructField("order_count", T.DoubleType()),
    T.StructField("cogs", T.DoubleType()),
    T.StructField("item_count", T.DoubleType()),
    T.StructField("bundle_count", T.DoubleType()),
    T.StructField("net_revenue", T.DoubleType()),
    T.StructField("profit_1", T.DoubleType()),
    T.StructField("profit_2", T.DoubleType()),
    T.StructField("extract_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("extracted_at", T.TimestampType()),
])

LINE_KEY = ["extract_id", "line_no"]

FACT_COLUMNS = ["extract_id", "line_no", "channel", "price_band", "sale_date",
                "order_count", "cogs", "item_count", "bundle_count", "net_revenue",
                "profit_1", "profit_2", "extracted_at"]

MONEY_TYPE = "decimal(24,6)"

# Accepted text form of sale_date: four-digit year, one- or two-digit month and day.
SALE_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def read_extract_lines(spark: SparkSession, base_dir: str, name: str = "daily_sales") -> DataFrame:
    """Read raw extract lines with their declared schema; fail on a missing column."""
    return conform(read_table(spark, base_dir, name), EXTRACT_LINE_SCHEMA, name)


def parsed_sale_date(raw: Column) -> Column:
    """The calendar day named by ``raw``, or null when it is not valid ``yyyy-M-d``."""
    return F.when(raw.rlike(SALE_DATE_PATTERN), raw.try_cast("date"))


def is_valid_line(raw_date: Column, channel: Column) -> Column:
    """Whether a line enters the fact: a valid sale date and no ';' in channel."""
    return parsed_sale_date(raw_date).isNotNull() & (F.instr(channel, ";") == 0)


def rejection_reason(raw_date: Column, channel: Column) -> Column:
    """Why a line is set aside: ``bad_date`` first, then ``bad_channel``; null when valid."""
    return (F.when(parsed_sale_date(raw_date).isNull(), F.lit("bad_date"))
            .when(F.instr(channel, ";") > 0, F.lit("bad_channel")))


def typed_measure(name: str) -> Column:
    """A measure in fact form: counts rounded half to even to whole numbers,
    money rounded half up to six decimals (the decimal cast rounds half up
    from the value's shortest decimal representation)."""
    if name in COUNTS:
        return F.bround(F.col(name), 0).cast("bigint").alias(name)
    return F.col(name).cast(MONEY_TYPE).alias(name)


RAW_MEASURES = ["order_count", "cogs", "item_count", "bundle_count", "net_revenue", "profit_1", "profit_2"]


def typed_line_columns(lines: DataFrame) -> list[Column]:
    """Fact columns computed from raw lines, in fact order."""
    return [F.col("extract_id"), F.col("line_no"), F.col("channel"), F.col("price_band"),
            parsed_sale_date(F.col("sale_date")).alias("sale_date"),
            *[typed_measure(m) for m in RAW_MEASURES], F.col("extracted_at")]


def fact_from_lines(lines: DataFrame, where: Column | None = None) -> DataFrame:
    """Valid, distinct lines as the typed fact.

    Copies of a line are identical, so they are removed with a distinct over
    the line's raw values and parsed date, before the money is converted to
    decimals: the shuffle carries plain doubles, and each distinct line is
    converted once. ``where`` is an optional predicate over the line key,
    ``channel``, ``price_band``, ``sale_date`` (parsed) or ``extracted_at``,
    applied before the de-duplication shuffle, which it shrinks.

    Lines are dealt out by band and day. Copies meet there, and so do all lines
    of a cube row, whatever its channel or group, so that sums per band and day
    need no further shuffle.
    """
    return dealt_fact(lines, {"price_band": F.col("price_band"), "sale_date": F.col("sale_date")}, where)


def dealt_fact(lines: DataFrame, deal: dict[str, Column], where: Column | None = None) -> DataFrame:
    """The fact of :func:`fact_from_lines` dealt out by the columns in ``deal``, which it keeps.

    They are computed from the columns that ``where`` can use, so that copies of a line meet.
    """
    valid = (lines
             .where(is_valid_line(F.col("sale_date"), F.col("channel")))
             .select("extract_id", "line_no", "channel", "price_band",
                     parsed_sale_date(F.col("sale_date")).alias("sale_date"),
                     *RAW_MEASURES, "extracted_at"))
    if where is not None:
        valid = valid.where(where)
    return distinct_lines(valid.withColumns(deal).repartition(*deal)).select(
        "extract_id", "line_no", "channel", "price_band", "sale_date",
        *[typed_measure(m) for m in RAW_MEASURES], "extracted_at", *[name for name in deal if name not in FACT_COLUMNS])


def distinct_lines(rows: DataFrame) -> DataFrame:
    """One row per (extract_id, line_no).

    Copies of a line are identical in every column, so a distinct over the
    row keeps exactly one row per line. It runs as a hash aggregation, which
    keeps the partitioning of ``rows`` where they are dealt out by some of their
    columns.
    """
    return rows.distinct()


def rejected_from_lines(lines: DataFrame) -> DataFrame:
    """Distinct invalid lines with the reason they were set aside."""
    reason = rejection_reason(F.col("sale_date"), F.col("channel"))
    return distinct_lines(
        lines.select("extract_id", "line_no", reason.alias("reason"), "channel",
                     F.col("sale_date").alias("raw_sale_date"), "extracted_at")
             .where(F.col("reason").isNotNull()))


def sale_month(col: Column) -> Column:
    """Partition value of a sale date: its month as ``yyyy-MM``."""
    return F.date_format(col, "yyyy-MM")


def write_fact(fact: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the fact as Parquet partitioned by sale month."""
    write_by_month(fact, path, mode)


# Lines of a month that are written as one file, at most about.
LINES_PER_FILE = 8_000_000


def write_fact_of(lines: DataFrame, path: str) -> None:
    """Write the fact of ``lines`` as :func:`write_fact` does, with a single shuffle.

    Copies meet in the place from which their month is written. Many lines are dealt out to several places for each
    month, so that a large month is not one task.
    """
    slices = 1 + lines.count() // LINES_PER_FILE
    deal = {"sale_month": sale_month(F.col("sale_date")), "slice": F.pmod(F.xxhash64(*LINE_KEY), F.lit(slices))}
    dealt_fact(lines, deal).drop("slice").write.partitionBy("sale_month").parquet(path)


def write_by_month(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a table with a ``sale_date`` column partitioned by sale month.

    The rebalance hint lets adaptive execution size the write tasks: small
    months are coalesced into few files, and a very large month is split over
    several tasks instead of landing in one.
    """
    (df.withColumn("sale_month", sale_month(F.col("sale_date")))
       .hint("rebalance", "sale_month")
       .write.mode(mode).partitionBy("sale_month").parquet(path))


def read_by_month(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """Read a table written by :func:`write_by_month`, optionally only the rows
    of ``start``..``end`` (dates or ISO text, both inclusive).

    The range is also stated on the ``sale_month`` partition column, so only
    the folders of the months in range are listed and read.
    """
    return between_days(spark.read.parquet(path), start, end).drop("sale_month")


def between_days(df: DataFrame, start=None, end=None) -> DataFrame:
    """Rows of ``start``..``end``, or all, of a table with ``sale_month`` and ``sale_date``."""
    if start is None:
        return df
    lo, hi = str(start)[:10], str(end)[:10]
    return df.where(F.col("sale_month").between(lo[:7], hi[:7])
                    & F.col("sale_date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))


def write_rejected(rejected: DataFrame, path: str, mode: str = "errorifexists") -> None:
    rejected.write.mode(mode).parquet(path)


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """Read a fact written by :func:`write_fact` (partition column dropped)."""
    return spark.read.parquet(path).select(*FACT_COLUMNS)


def ingest(spark: SparkSession, lines: DataFrame, fact_path: str, quarantine_path: str) -> DataFrame:
    """Load extract lines: write the fact (partitioned by sale month) and the
    quarantine table, and return the written fact."""
    write_fact(fact_from_lines(lines), fact_path)
    write_rejected(rejected_from_lines(lines), quarantine_path)
    return read_fact(spark, fact_path)
