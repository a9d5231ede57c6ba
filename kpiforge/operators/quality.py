"""Data-quality audits of the extract lines, the fact and the reporting groups.

Each audit is a grouped aggregation or a join against a small master table;
lines are always counted by their identity (extract_id, line_no), so repeated
copies never inflate a count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.functions.metrics import to_cents
from kpiforge.functions.periods import utc_day, utc_moment
from kpiforge.operators.cube import TOTAL, resolve_members
from kpiforge.session import broadcast_if_small


def _revenue(col: str = "net_revenue") -> Column:
    return to_cents(F.coalesce(F.sum(col), F.lit(0)))


def unknown_values(fact: DataFrame, master: DataFrame, column: str) -> DataFrame:
    """Fact values of ``column`` equal to no master value (exact match), with
    their line count, net revenue and first and last sale day."""
    known = broadcast_if_small(master.select(column).distinct())
    return (fact.where(F.col(column).isNotNull())
                .join(known, column, "left_anti")
                .groupBy(column)
                .agg(F.count(F.lit(1)).alias("line_count"), _revenue().alias("net_revenue"),
                     F.min("sale_date").alias("first_day"), F.max("sale_date").alias("last_day")))


def duplicate_keys(fact: DataFrame) -> DataFrame:
    """(channel, band, day) keys reported by two or more distinct lines."""
    return (fact.groupBy("channel", "price_band", "sale_date")
                .agg(F.count(F.lit(1)).alias("line_count"),
                     F.countDistinct("extract_id").alias("extract_count"),
                     _revenue().alias("net_revenue"))
                .where(F.col("line_count") >= 2))


def derived_field_mismatch(valid_lines: DataFrame) -> DataFrame:
    """Valid lines whose copied year, quarter or month disagree with sale_date.

    ``valid_lines`` holds one row per distinct valid line with the parsed
    ``sale_date`` and the raw ``year``, ``quarter`` and ``month`` fields. A
    quarter may be written ``yyyy-q`` or ``yyyy-0q``; a null field never
    mismatches. Weekday text is not checked.
    """
    d = F.col("sale_date")
    q = F.quarter(d).cast("string")
    year_bad = F.col("year").isNotNull() & (F.col("year") != F.year(d))
    quarter_bad = (F.col("quarter").isNotNull()
                   & (F.col("quarter") != F.concat(F.year(d).cast("string"), F.lit("-"), q))
                   & (F.col("quarter") != F.concat(F.year(d).cast("string"), F.lit("-0"), q)))
    month_bad = F.col("month").isNotNull() & (F.col("month") != F.date_format(d, "yyyy-MM"))
    bad = F.array_compact(F.array(F.when(year_bad, F.lit("year")),
                                  F.when(quarter_bad, F.lit("quarter")),
                                  F.when(month_bad, F.lit("month"))))
    return (valid_lines.select("extract_id", "line_no", "sale_date", bad.alias("bad_fields"))
                       .where(F.size("bad_fields") > 0))


def delivery_audit(extracts: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Per delivered file: distinct lines received, repeated copies, completeness
    against the declared count, and the largest delivery lag of a valid line.

    One pass over the raw lines gives, per extract, the distinct line count,
    the row count and the oldest valid sale day.
    """
    from kpiforge.sources.extract import parsed_sale_date, rejection_reason
    valid_day = F.when(rejection_reason(F.col("sale_date"), F.col("channel")).isNull(),
                       parsed_sale_date(F.col("sale_date")))
    received = (raw_lines.groupBy("extract_id")
                         .agg(F.countDistinct("line_no").alias("received_lines"),
                              F.count(F.lit(1)).alias("_rows"),
                              F.min(valid_day).alias("_oldest_sale")))
    out = extracts.join(received, "extract_id", "left")
    received_lines = F.coalesce(F.col("received_lines"), F.lit(0)).cast("bigint")
    return out.select(
        "extract_id", "feed", "delivered_at", "declared_rows",
        received_lines.alias("received_lines"),
        (F.coalesce(F.col("_rows"), F.lit(0)) - received_lines).cast("bigint").alias("repeated_lines"),
        F.when(F.col("declared_rows").isNotNull(), F.col("declared_rows") == received_lines)
         .alias("complete"),
        F.datediff(utc_day(F.col("delivered_at")), F.col("_oldest_sale")).cast("int").alias("max_lag_days"))


def channel_activity(fact: DataFrame, channels: DataFrame) -> DataFrame:
    """Per sold channel: first and last sale day, active days, the opening period
    from the master, and lines sold outside it (null when not in the master)."""
    master = broadcast_if_small(channels.select("channel", "opened_on", "closed_on"))
    joined = fact.join(master, "channel", "left")
    outside = ((F.col("sale_date") < F.col("opened_on"))
               | (F.col("closed_on").isNotNull() & (F.col("sale_date") >= F.col("closed_on"))))
    in_master = F.max(F.col("opened_on").isNotNull().cast("int")) == 1
    return (joined.groupBy("channel")
                  .agg(F.min("sale_date").alias("first_day"), F.max("sale_date").alias("last_day"),
                       F.countDistinct("sale_date").alias("active_days"),
                       F.first("opened_on", ignorenulls=True).alias("opened_on"),
                       F.first("closed_on", ignorenulls=True).alias("closed_on"),
                       F.when(in_master, F.sum(F.when(outside, 1).otherwise(0)))
                        .cast("bigint").alias("lines_outside")))


def group_member_check(groups: DataFrame, channels: DataFrame) -> DataFrame:
    """Each distinct membership with how often it is listed and whether the
    member is a known channel (exact match)."""
    known = broadcast_if_small(channels.select("channel").distinct().withColumn("known", F.lit(True)))
    return (groups.groupBy("group_name", "channel").agg(F.count(F.lit(1)).alias("listed"))
                  .join(known, "channel", "left")
                  .select("group_name", "channel", "listed",
                          F.coalesce(F.col("known"), F.lit(False)).alias("known")))


def rollup_consistency(cube: DataFrame, groups: DataFrame) -> DataFrame:
    """Per group row channel (TOTAL and groups) and month: the group's own net
    revenue against the sum of its distinct members' banded leaf rows.

    One pass over the cube sums net revenue per channel and month into group
    totals and banded leaf totals; each leaf total is fanned out to TOTAL and
    its groups, and one grouping puts every group next to its members' sum.
    """
    month = F.trunc("sale_date", "month").alias("month")
    banded_leaf = ~F.col("is_group") & F.col("price_band").isNotNull()
    monthly = (cube.where(F.col("is_group") | banded_leaf)
                   .groupBy("channel", "is_group", month)
                   .agg(F.sum("net_revenue").alias("rev")))
    members = broadcast_if_small(resolve_members(groups).groupBy("channel")
                                 .agg(F.collect_set("group_name").alias("groups")))
    joined = monthly.join(members, "channel", "left")
    as_group = F.array(F.struct(F.col("channel").alias("target"), F.col("rev").alias("group_rev"),
                                F.lit(None).cast("decimal(28,2)").alias("member_rev")))
    as_member = F.transform(F.concat(F.array(F.lit(TOTAL)), F.coalesce("groups", F.array().cast("array<string>"))),
                            lambda t: F.struct(t.alias("target"), F.lit(None).cast("decimal(28,2)").alias("group_rev"),
                                               F.col("rev").alias("member_rev")))
    rows = joined.select("month", F.explode(F.when(F.col("is_group"), as_group).otherwise(as_member)).alias("r"))
    both = (rows.select(F.col("r.target").alias("channel"), "month", "r.group_rev", "r.member_rev")
                .groupBy("channel", "month")
                .agg(F.sum("group_rev").alias("group_revenue"), F.sum("member_rev").alias("member_revenue"),
                     F.max(F.col("group_rev").isNotNull()).alias("_has_group")))
    g = to_cents(F.col("group_revenue"))
    m = to_cents(F.coalesce(F.col("member_revenue"), F.lit(0)))
    return both.where("_has_group").select("channel", "month", g.alias("group_revenue"),
                                            m.alias("member_revenue"),
                                            (g - m).cast("decimal(18,2)").alias("difference"))


def late_correction_impact(fact: DataFrame) -> DataFrame:
    """Per channel and sale month: net revenue at month close (end of the 5th
    day of the following month, UTC), final revenue, and lines after close."""
    month = F.trunc("sale_date", "month")
    close = utc_moment(F.date_add(F.add_months(month, 1), 5))
    late = F.col("extracted_at") >= close
    sums = (fact.groupBy("channel", month.alias("month"))
                .agg(F.sum(F.when(~late, F.col("net_revenue"))).alias("_close"),
                     F.sum("net_revenue").alias("_final"),
                     F.sum(F.when(late, 1).otherwise(0)).alias("late_lines")))
    c = to_cents(F.coalesce(F.col("_close"), F.lit(0)))
    f = to_cents(F.coalesce(F.col("_final"), F.lit(0)))
    return sums.select("channel", "month", c.alias("close_revenue"), f.alias("final_revenue"),
                       (f - c).cast("decimal(18,2)").alias("change"),
                       F.col("late_lines").cast("bigint").alias("late_lines"))


def missing_days(sales: DataFrame, sender: str, latest: Column) -> DataFrame:
    """Unbroken runs of days without any sale of a sender, after its first sale day and up to ``latest``.

    ``still_silent`` tells runs that reach ``latest``.
    """
    days = sales.select(sender, "sale_date").distinct()
    following = F.lead("sale_date").over(Window.partitionBy(sender).orderBy("sale_date"))
    until = F.coalesce(F.date_sub(following, 1), latest)
    runs = days.select(sender, F.date_add("sale_date", 1).alias("first_day"), until.alias("last_day"))
    return runs.where("first_day <= last_day").select(
        sender, "first_day", "last_day", (F.datediff("last_day", "first_day") + 1).alias("days"),
        (F.col("last_day") == latest).alias("still_silent"))
