"""Shared inputs of the named jobs: raw lines, fact, groups and cube."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions.periods import as_date
from kpiforge.operators.cube import TOTAL, build_cube, resolve_members
from kpiforge.session import broadcast_if_small
from kpiforge.sources.extract import fact_from_lines, parsed_sale_date, read_extract_lines
from kpiforge.sources.tables import (CHANNEL_GROUPS_SCHEMA, CHANNELS_SCHEMA, EXTRACTS_SCHEMA,
                                     PRICE_BANDS_SCHEMA, REPORT_REQUESTS_SCHEMA, read_conformed)


def lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_extract_lines(spark, base_dir)


def groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_conformed(spark, base_dir, "channel_groups", CHANNEL_GROUPS_SCHEMA)


def channels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_conformed(spark, base_dir, "channels", CHANNELS_SCHEMA)


def price_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_conformed(spark, base_dir, "price_bands", PRICE_BANDS_SCHEMA)


def extracts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_conformed(spark, base_dir, "extracts", EXTRACTS_SCHEMA)


def report_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_conformed(spark, base_dir, "report_requests", REPORT_REQUESTS_SCHEMA)


class DateFilter(NamedTuple):
    """A condition on the parsed sale date, and a wider one on its raw text that the Parquet scan can apply."""

    day: Column
    text: Column


def date_range(start=None, end=None, *ranges) -> DateFilter | None:
    """Filter on ``sale_date`` for one or more inclusive ranges.

    Valid dates begin with a four-digit year, so the years of a range bound the text.
    """
    pairs = [(start, end), *ranges] if start is not None else list(ranges)
    days, texts = [], []
    for s, e in pairs:
        days.append(F.col("sale_date").between(as_date(s), as_date(e)))
        texts.append((F.col("sale_date") >= F.year(as_date(s)).cast("string"))
                     & (F.col("sale_date") < (F.year(as_date(e)) + 1).cast("string")))
    return DateFilter(reduce(or_, days), reduce(or_, texts)) if days else None


def fact(spark: SparkSession, base_dir: str, where: DateFilter | None = None) -> DataFrame:
    """The typed, de-duplicated fact; ``where`` filters lines before de-duplication."""
    return _dated_fact(lines(spark, base_dir), where)


def _dated_fact(raw: DataFrame, where: DateFilter | None) -> DataFrame:
    return fact_from_lines(raw.where(where.text), where.day) if where else fact_from_lines(raw)


def cube(spark: SparkSession, base_dir: str, where: DateFilter | None = None,
         only_channels: Sequence[str] | None = None) -> DataFrame:
    """The cube, optionally restricted to some channel names and a date predicate.

    With ``only_channels`` only the named groups are rolled up and, unless TOTAL
    is among the names, only the lines of the named leaves and of the named groups'
    members are read; the rows of the named channels are the same as in the full cube.
    """
    g = groups(spark, base_dir)
    raw = lines(spark, base_dir)
    names = list(dict.fromkeys(only_channels or []))
    if names:
        g = g.where(F.col("group_name").isin(names))
    if names and TOTAL not in names:
        wanted = (resolve_members(g).select("channel")
                  .unionByName(spark.createDataFrame([(n,) for n in names], "channel string"))
                  .distinct())
        raw = raw.join(broadcast_if_small(wanted), "channel", "left_semi")
    return build_cube(_dated_fact(raw, where), g)


def latest_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row, ``latest_date``: the latest sale day of any valid line.

    Copies of a line are identical, so a max needs no de-duplication: partial
    maxima per task, one tiny final aggregation.
    """
    raw = lines(spark, base_dir)
    valid = raw.where(F.instr(F.col("channel"), ";") == 0)
    return valid.agg(F.max(parsed_sale_date(F.col("sale_date"))).alias("latest_date"))


def latest_sale_date(spark: SparkSession, base_dir: str) -> Column:
    """The latest sale day as a date literal.

    It is one aggregate value, computed once; as a literal it folds into the
    report windows, so date predicates stay constants that prune scans and
    are not re-evaluated as a subquery at every use.
    """
    return F.lit(latest_frame(spark, base_dir).first()["latest_date"])
