"""Repair of misspelt channels, price bands and dates in extract lines.

Reports leave out lines whose date or channel can't be read, and file others under names of their own. Where the
master tables leave no doubt about what was meant, the line is put right; everything else stays as delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.session import broadcast_if_small
from kpiforge.sources.extract import (RAW_MEASURES, distinct_lines, is_valid_line, parsed_sale_date, rejection_reason,
                                      typed_measure)

# Further forms of a date, beside the usual one: how each looks and how it is read.
OTHER_DATES = {r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$": "d.M.yyyy", "^[0-9]{8}$": "yyyyMMdd"}


def repaired_date(raw: Column) -> Column:
    """The day that a text names in any accepted form, blanks at its ends aside; null if none."""
    text = F.trim(raw)
    forms = [F.when(text.rlike(looks), F.try_to_date(text, form)) for looks, form in OTHER_DATES.items()]
    return F.coalesce(parsed_sale_date(text), *forms)


def _plain(name: str | Column) -> Column:
    return F.lower(F.trim(name))


def with_master_name(lines: DataFrame, master: DataFrame, column: str, text: Column) -> DataFrame:
    """Replace ``column`` by the name of ``master`` that ``text`` equals, else by the only one that it equals without
    regard to case and blanks at the ends; otherwise keep it."""
    names = (master.where(F.col(column).isNotNull()).groupBy(_plain(column).alias("plain"))
                   .agg(F.collect_set(column).alias("names")))
    meant = (F.when(F.array_contains("names", text), text).when(F.size("names") == 1, F.col("names")[0])
              .otherwise(F.col(column)))
    return (lines.join(broadcast_if_small(names), _plain(text) == F.col("plain"), "left")
                 .withColumn(column, F.coalesce(meant, F.col(column))).drop("plain", "names"))


def repaired_lines(lines: DataFrame, channels: DataFrame, price_bands: DataFrame) -> DataFrame:
    """Distinct lines with channel and price band put right, the day they name (``day``) and whether the repair
    changed what reports show (``repaired``). Lines beyond repair are still among them."""
    rows = distinct_lines(lines.select("extract_id", "line_no", "channel", "price_band", "sale_date", *RAW_MEASURES,
                                       "extracted_at"))
    rows = rows.withColumns({"given_channel": F.col("channel"), "given_band": F.col("price_band")})
    rows = with_master_name(rows, channels.select("channel"), "channel", F.substring_index("channel", ";", 1))
    rows = with_master_name(rows, price_bands.select("price_band"), "price_band", F.col("price_band"))
    was_valid = F.coalesce(is_valid_line(F.col("sale_date"), F.col("given_channel")), F.lit(False))
    changed = (~F.col("channel").eqNullSafe(F.col("given_channel"))
               | ~F.col("price_band").eqNullSafe(F.col("given_band")))
    return (rows.withColumn("repaired", ~was_valid | changed).withColumn("day", repaired_date(F.col("sale_date")))
                .drop("given_channel", "given_band"))


def repaired_fact(repaired: DataFrame) -> DataFrame:
    """The typed fact of all lines that are valid after :func:`repaired_lines`."""
    valid = repaired.where(F.col("day").isNotNull() & (F.instr("channel", ";") == 0))
    return valid.select("extract_id", "line_no", "channel", "price_band", F.col("day").alias("sale_date"),
                        *[typed_measure(m) for m in RAW_MEASURES], "extracted_at", "repaired")


def beyond_repair(repaired: DataFrame) -> DataFrame:
    """The other lines, with the reason."""
    reason = rejection_reason(F.coalesce(F.col("day").cast("string"), F.lit("")), F.col("channel"))
    return (repaired.select("extract_id", "line_no", reason.alias("reason"), "channel",
                            F.col("sale_date").alias("raw_sale_date"), "extracted_at")
                    .where(F.col("reason").isNotNull()))
