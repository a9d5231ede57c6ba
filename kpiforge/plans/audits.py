"""Jobs that audit deliveries, the fact and the reporting configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.operators import quality as q
from kpiforge.operators.cube import TOTAL
from kpiforge.operators.names import nearest_names
from kpiforge.plans import common
from kpiforge.sources.extract import LINE_KEY, is_valid_line, typed_line_columns


def _valid_lines(spark, base_dir, extra=()):
    """Valid lines with typed columns (copies still present)."""
    raw = common.lines(spark, base_dir)
    return (raw.where(is_valid_line(F.col("sale_date"), F.col("channel")))
               .select(*typed_line_columns(raw), *extra))


def unknown_channels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact channel names missing from the channel master, with their volume."""
    return q.unknown_values(common.fact(spark, base_dir), common.channels(spark, base_dir), "channel")


def unknown_price_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact band labels missing from the band list, with their volume."""
    out = q.unknown_values(common.fact(spark, base_dir), common.price_bands(spark, base_dir), "price_band")
    return out.select("price_band", "line_count", "net_revenue")


def duplicate_fact_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channel, band and day keys reported by more than one distinct line."""
    return q.duplicate_keys(common.fact(spark, base_dir))


def derived_field_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid lines whose copied calendar fields disagree with their sale date."""
    lines = _valid_lines(spark, base_dir, [F.col("year"), F.col("quarter"), F.col("month")])
    return q.derived_field_mismatch(lines.dropDuplicates(LINE_KEY))


def extract_delivery_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each delivered file against its declared line count, with repeats and lag."""
    return q.delivery_audit(common.extracts(spark, base_dir), common.lines(spark, base_dir))


def channel_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sold channel: sale-day span, active days and lines outside its opening period."""
    return q.channel_activity(common.fact(spark, base_dir), common.channels(spark, base_dir))


def group_member_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reporting group memberships with repeat counts and whether the member is known."""
    return q.group_member_check(common.groups(spark, base_dir), common.channels(spark, base_dir))


def rollup_consistency_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each group and TOTAL per month against the sum of its member leaf rows."""
    return q.rollup_consistency(common.cube(spark, base_dir), common.groups(spark, base_dir))


def late_correction_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change of monthly channel revenue through lines delivered after month close."""
    return q.late_correction_impact(common.fact(spark, base_dir))


def suggest_channel_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unknown channel names in sales lines, groups and saved requests, with the known names that were probably meant."""
    groups = common.groups(spark, base_dir)
    asked = common.report_requests(spark, base_dir).select("request_id", F.explode(F.array_distinct("channels")).alias("name"))
    used = {"sales": common.fact(spark, base_dir).select(F.col("channel").alias("name")),
            "groups": groups.distinct().select(F.col("channel").alias("name")),
            "requests": asked.select("name")}
    master = common.channels(spark, base_dir).select(F.col("channel").alias("name"))
    askable = master.union(groups.select("group_name")).union(spark.createDataFrame([(TOTAL,)], "name string"))
    uses = known = None
    for source, names in used.items():
        names = names.where("name IS NOT NULL").groupBy("name").agg(F.count("*").alias("uses"))
        names = names.select(F.lit(source).alias("source"), "name", "uses")
        valid = (askable if source == "requests" else master).distinct().select(F.lit(source).alias("source"), "name")
        uses, known = (names, valid) if uses is None else (uses.union(names), known.union(valid))
    known = known.where("name IS NOT NULL")
    return nearest_names(uses.join(known, ["source", "name"], "left_anti"), known)


def missing_sales_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of days for which a feed has sent no sales, from its first sale day to the latest one of all."""
    fact = common.fact(spark, base_dir)
    feeds = common.extracts(spark, base_dir).select("extract_id", "feed")
    return q.missing_days(fact.join(feeds, "extract_id"), "feed", common.latest_sale_date(spark, base_dir))
