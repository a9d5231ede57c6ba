"""The daily KPI cube: leaf channels, the company total and reporting groups.

Leaf rows are one per (channel, price band, day) of the fact, null band
included. Group rows sum the fact lines of their members with a non-null band;
``TOTAL`` sums every channel. Groups overlap (a channel is in its brand group,
its marketplace group and ``Marketplaces``), so Spark's ``rollup``/``cube``
cannot express them; a membership join does.

Plan shape: each distinct line is fanned out to the keys it feeds (its
channel, TOTAL, its groups) through a broadcast lookup of member channels
(behind a size check), then one partial+final aggregation yields the exact
six-decimal sums of every cube key. Money is rounded to cents only after
summing, at every level, and ratios come from the rounded sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.functions.metrics import MEASURES, MONEY, finish_measures, from_micro, sum_measures, to_micro, with_ratios
from kpiforge.session import BROADCAST_ROW_LIMIT, broadcast_if_small
from kpiforge.sources.extract import dealt_fact

TOTAL = "TOTAL"

CUBE_KEY = ["channel", "price_band", "sale_date"]
CUBE_COLUMNS = ["channel", "is_group", "price_band", "sale_date", *MEASURES,
                "net_basket", "margin_pct"]


def resolve_members(groups: DataFrame) -> DataFrame:
    """Distinct (group_name, channel) memberships; a pair listed twice counts once."""
    return (groups.select("group_name", "channel")
                  .where(F.col("group_name").isNotNull() & F.col("channel").isNotNull())
                  .distinct())


def member_groups(groups: DataFrame) -> DataFrame:
    """One row per member channel with the array of its groups, broadcast when
    small: the lookup that fans a line out to its groups.

    The size check counts the membership rows, which bound the per-channel
    rows from above, so it needs no aggregation of its own.
    """
    members = resolve_members(groups)
    per_channel = members.groupBy("channel").agg(F.collect_set("group_name").alias("groups"))
    return F.broadcast(per_channel) if members.count() <= BROADCAST_ROW_LIMIT else per_channel


_TARGET = "array<struct<target:string,is_group:boolean>>"


def cube_targets(lines: DataFrame, groups: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each line once per cube key it feeds: its own channel (leaf) and, when
    it has a band, TOTAL and every group it is a member of.

    Lines are joined to one small row per member channel (an array of its
    groups) and exploded, so a line is never repeated per membership before
    the map-side partial aggregation collapses it. ``keep`` names further
    columns to carry along.
    """
    with_groups = lines.join(member_groups(groups), "channel", "left")
    banded = F.col("price_band").isNotNull()
    own = F.array(F.struct(F.col("channel").alias("target"), F.lit(False).alias("is_group")))
    total = F.when(banded, F.array(F.struct(F.lit(TOTAL).alias("target"), F.lit(True).alias("is_group")))) \
             .otherwise(F.array().cast(_TARGET))
    grouped = F.when(banded & F.col("groups").isNotNull(),
                     F.transform("groups", lambda g: F.struct(g.alias("target"), F.lit(True).alias("is_group")))) \
               .otherwise(F.array().cast(_TARGET))
    return (with_groups.select(F.explode(F.concat(own, total, grouped)).alias("t"),
                               "price_band", "sale_date", *MEASURES, *keep)
                       .select(F.col("t.target").alias("channel"), F.col("t.is_group").alias("is_group"),
                               "price_band", "sale_date", *MEASURES, *keep))


def total_sums(fact: DataFrame) -> DataFrame:
    """Exact sums of the company total per band and day (banded lines only)."""
    return (fact.where(F.col("price_band").isNotNull())
                .groupBy("price_band", "sale_date").agg(*sum_measures())
                .withColumn("channel", F.lit(TOTAL)))


def group_sums(fact: DataFrame, groups: DataFrame) -> DataFrame:
    """Exact sums per group, band and day over member channels (banded lines only)."""
    members = broadcast_if_small(resolve_members(groups))
    return (fact.where(F.col("price_band").isNotNull())
                .join(members, "channel")
                .groupBy("group_name", "price_band", "sale_date").agg(*sum_measures())
                .withColumnRenamed("group_name", "channel"))


def finish(sums: DataFrame, is_group) -> DataFrame:
    """Round exact sums to cents, add ratios and the ``is_group`` flag."""
    flag = is_group if not isinstance(is_group, bool) else F.lit(is_group)
    rounded = sums.select("channel", flag.alias("is_group"), "price_band", "sale_date",
                          *finish_measures(sums))
    return with_ratios(rounded).select(*CUBE_COLUMNS)


def micro_sums(fact: DataFrame, groups: DataFrame, dealt_by: tuple[str, ...] = ()) -> DataFrame:
    """Exact sums of every cube key, with ``is_group`` and money in whole micro-euros.

    One aggregation over the fanned-out lines; map-side partial aggregation
    collapses hot keys before the shuffle. Exact sums are additive: the sums of a
    fact split in two parts add up to the sums of the whole, which is what
    incremental merges rely on.

    ``dealt_by`` names further columns of ``fact`` that follow from band and day and
    by which its lines are dealt out; the sums are then made where the lines are.
    """
    micro = fact.select("channel", "price_band", "sale_date", *dealt_by,
                        *[to_micro(F.col(m)).alias(m) if m in MONEY else F.col(m) for m in MEASURES])
    sums = (cube_targets(micro, groups, keep=dealt_by)
            .groupBy("channel", "is_group", "price_band", "sale_date", *dealt_by)
            .agg(*[F.sum(m).alias(m) for m in MEASURES]))
    return sums.select("channel", "is_group", "price_band", "sale_date",
                       *[F.coalesce(F.col(m), F.lit(0)).alias(m) for m in MEASURES])


def in_euros(sums: DataFrame) -> DataFrame:
    """:func:`micro_sums` with money as exact ``decimal(38,6)``."""
    return sums.select("channel", "is_group", "price_band", "sale_date",
                       *[from_micro(F.col(m)).alias(m) if m in MONEY else F.col(m) for m in MEASURES])


def cube_sums(fact: DataFrame, groups: DataFrame) -> DataFrame:
    """Exact (unrounded) sums of every cube key, with ``is_group``."""
    return in_euros(micro_sums(fact, groups))


def cube_history(fact: DataFrame, groups: DataFrame, since: DataFrame) -> DataFrame:
    """The states that each cube row has had since a moment: key and measures plus
    ``valid_from`` and ``valid_to``, the deliveries that brought the state and ended it.

    ``since(sale_date, since)`` has that moment for each day; other days are left
    out. What was delivered before it is one state, with a null ``valid_from``.
    The cube as it stood before a moment ``t`` is the rows with ``valid_from``
    null or before ``t`` and ``valid_to`` null or not before ``t``; the present cube
    is the rows without ``valid_to``. A line without a delivery time comes last.
    """
    delivered = F.coalesce("extracted_at", F.lit("9999-12-31").cast("timestamp"))
    micro = fact.join(broadcast_if_small(since), "sale_date").select(
        "channel", "price_band", "sale_date", F.when(delivered >= F.col("since"), delivered).alias("valid_from"),
        *[to_micro(F.col(m)).alias(m) if m in MONEY else F.col(m) for m in MEASURES])
    key = ["channel", "is_group", "price_band", "sale_date"]
    added = (cube_targets(micro, groups, keep=("valid_from",)).groupBy(*key, "valid_from")
             .agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MEASURES]))
    in_order = Window.partitionBy(*key).orderBy("valid_from")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = added.select(*key, "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"),
                          *[F.sum(m).over(so_far).alias(m) for m in MEASURES])
    exact = states.select(*key, "valid_from", "valid_to",
                          *[from_micro(F.col(m)).alias(m) if m in MONEY else F.col(m) for m in MEASURES])
    return exact.select(*key, "valid_from", "valid_to", *finish_measures(exact))


def finish_sums(sums: DataFrame) -> DataFrame:
    """Cube rows from exact sums carrying their own ``is_group`` column."""
    return finish(sums, F.col("is_group"))


def build_cube(fact: DataFrame, groups: DataFrame) -> DataFrame:
    """The cube: leaf rows, TOTAL rows and one row set per reporting group."""
    return finish_sums(cube_sums(fact, groups))


def cube_by_month(lines: DataFrame, groups: DataFrame) -> DataFrame:
    """The cube of extract lines with each band's month in one place, where its days can be added up without a shuffle."""
    fact = dealt_fact(lines, {"price_band": F.col("price_band"), "month": F.trunc("sale_date", "month")})
    return finish_sums(in_euros(micro_sums(fact, groups, dealt_by=("month",))))


def company_total(fact: DataFrame) -> DataFrame:
    """Daily company KPIs per band over all channels, whatever their spelling."""
    return finish(total_sums(fact), True).drop("channel", "is_group")


def channel_group_rollup(fact: DataFrame, groups: DataFrame) -> DataFrame:
    """Daily KPIs per band for every reporting group (TOTAL excluded)."""
    return (finish(group_sums(fact, groups), True)
            .withColumnRenamed("channel", "group_name").drop("is_group"))


def dimension_values(cube: DataFrame) -> DataFrame:
    """Channel names (leaves, groups, TOTAL) and non-null bands a report can ask for,
    numbered per dimension in binary code-point order (one pass over the cube)."""
    pairs = F.array(F.struct(F.lit("channel").alias("dimension"), F.col("channel").alias("value")),
                    F.struct(F.lit("price_band").alias("dimension"), F.col("price_band").alias("value")))
    values = (cube.select(F.explode(pairs).alias("p")).select("p.*")
                  .where(F.col("value").isNotNull()).distinct())
    w = Window.partitionBy("dimension").orderBy("value")
    return values.withColumn("position", F.row_number().over(w).cast("int"))


def channel_summary(valid_lines: DataFrame) -> DataFrame:
    """Per channel of valid lines: whether any line has a band, and the last
    sale day (``valid_lines`` needs ``channel``, ``price_band``, ``sale_date``)."""
    return (valid_lines.groupBy("channel")
                       .agg(F.max(F.col("price_band").isNotNull()).alias("banded"),
                            F.max("sale_date").alias("last_day")))


def channel_names_from(summary: DataFrame, groups: DataFrame) -> DataFrame:
    """The distinct channel values the cube holds, from a :func:`channel_summary`:
    every leaf; TOTAL when any line has a band; each group with a banded line
    of a member."""
    leaves = summary.select("channel")
    banded = summary.where("banded").select("channel")
    total = banded.select(F.lit(TOTAL).alias("channel")).distinct()
    grouped = (banded.join(broadcast_if_small(resolve_members(groups)), "channel")
                     .select(F.col("group_name").alias("channel")).distinct())
    return leaves.unionByName(total).unionByName(grouped).distinct()
